, rows AS (SELECT m.item_id, r.quantity * CAST(i.ing_price AS DOUBLE) / i.ing_weight AS cost
           FROM recipe r JOIN menu_items m ON r.recipe_id = m.sku LEFT JOIN ingredients i ON r.ing_id = i.ing_id),
uc AS (SELECT item_id, CASE WHEN COUNT(cost) = COUNT(*) THEN SUM(cost) END AS unit_cost FROM rows GROUP BY 1),
p AS (SELECT item_id, item_name, CAST(SUM(quantity) AS BIGINT) AS units, CAST(SUM(revenue) AS DOUBLE) AS revenue FROM sales GROUP BY 1, 2)
SELECT p.item_id, p.item_name, p.units, p.revenue, p.units * uc.unit_cost AS cost, p.revenue - p.units * uc.unit_cost AS margin,
  (p.revenue - p.units * uc.unit_cost) / NULLIF(p.revenue, 0) AS margin_pct
FROM p LEFT JOIN uc USING (item_id)
