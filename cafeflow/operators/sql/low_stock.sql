SELECT i.ing_id, i.ing_name, i.ing_weight, i.ing_meas AS measurement, CAST(SUM(v.quantity) AS BIGINT) AS quantity_left
FROM ingredients i JOIN inventory v ON i.ing_id = v.ing_id GROUP BY 1, 2, 3, 4 HAVING SUM(v.quantity) < 5
