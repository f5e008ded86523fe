, l AS (SELECT DISTINCT * FROM order_lines WHERE created_at IS NOT NULL),
u AS (SELECT r.ing_id, CAST(l.created_at AS DATE) AS d, SUM(l.quantity * r.quantity) AS u
      FROM l JOIN menu_items m ON l.item_id = m.item_id JOIN recipe r ON r.recipe_id = m.sku GROUP BY 1, 2),
c AS (SELECT ing_id, d, SUM(COALESCE(u, 0)) OVER (PARTITION BY ing_id ORDER BY d) AS cum FROM u),
s AS (SELECT i.ing_id, CAST(COALESCE((SELECT SUM(quantity) FROM inventory v WHERE v.ing_id = i.ing_id), 0) * i.ing_weight AS BIGINT) AS stock_units
      FROM ingredients i)
SELECT s.ing_id, s.stock_units, CAST(COALESCE((SELECT SUM(u.u) FROM u WHERE u.ing_id = s.ing_id), 0) AS BIGINT) AS total_usage,
  CASE WHEN s.stock_units <= 0 THEN (SELECT min(CAST(created_at AS DATE)) FROM l)
       ELSE (SELECT min(c.d) FROM c WHERE c.ing_id = s.ing_id AND c.cum >= s.stock_units) END AS depleted_on
FROM s
