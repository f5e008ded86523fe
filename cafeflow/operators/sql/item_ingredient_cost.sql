, rows AS (SELECT m.item_id, m.sku, m.item_name, m.item_price, r.quantity * CAST(i.ing_price AS DOUBLE) / i.ing_weight AS cost
           FROM recipe r JOIN menu_items m ON r.recipe_id = m.sku LEFT JOIN ingredients i ON r.ing_id = i.ing_id)
SELECT item_id, sku, item_name, item_price, COUNT(*) AS recipe_rows,
  CASE WHEN COUNT(cost) = COUNT(*) THEN SUM(cost) END AS unit_cost
FROM rows GROUP BY 1, 2, 3, 4
