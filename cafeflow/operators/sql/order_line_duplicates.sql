, c AS (SELECT row_id, COUNT(*) AS copies FROM order_lines GROUP BY row_id HAVING COUNT(*) > 1),
d AS (SELECT row_id, COUNT(*) AS variants FROM (SELECT DISTINCT * FROM order_lines) GROUP BY row_id)
SELECT c.row_id, c.copies, d.variants = 1 AS identical FROM c JOIN d USING (row_id)
