SELECT ing_id, COUNT(*) AS records, CAST(SUM(quantity) AS BIGINT) AS quantity FROM inventory
WHERE ing_id NOT IN (SELECT ing_id FROM ingredients) GROUP BY ing_id
