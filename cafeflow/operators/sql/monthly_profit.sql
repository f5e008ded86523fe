, parts AS (SELECT m.item_id, r.quantity * CAST(i.ing_price AS DOUBLE) / i.ing_weight AS cost
            FROM recipe r JOIN menu_items m ON r.recipe_id = m.sku LEFT JOIN ingredients i ON r.ing_id = i.ing_id),
costs AS (SELECT item_id, SUM(cost) AS unit_cost FROM parts GROUP BY 1 HAVING COUNT(cost) = COUNT(*)),
sold AS (SELECT year(created_at) AS year, month(created_at) AS month, SUM(revenue) AS revenue,
                SUM(revenue) FILTER (unit_cost IS NULL) AS uncosted, SUM(quantity * unit_cost) AS ingredients
         FROM timed_sales LEFT JOIN costs USING (item_id) GROUP BY 1, 2),
paid AS (SELECT DISTINCT date, shift_id, staff_id, sal_per_hour, CASE WHEN seconds > 0 THEN seconds ELSE seconds + 86400 END AS seconds FROM worked),
wages AS (SELECT year(date) AS year, month(date) AS month, SUM(seconds / 3600.0 * CAST(sal_per_hour AS DOUBLE)) AS wages FROM paid GROUP BY 1, 2)
SELECT CAST(year AS INT) AS year, CAST(month AS INT) AS month, CAST(COALESCE(revenue, 0) AS DECIMAL(38,2)) AS revenue,
  CAST(COALESCE(uncosted, 0) AS DECIMAL(38,2)) AS uncosted_revenue, COALESCE(ingredients, 0) AS ingredient_cost, COALESCE(wages, 0) AS labour_cost,
  CAST(COALESCE(revenue, 0) AS DOUBLE) - COALESCE(ingredients, 0) - COALESCE(wages, 0) AS profit
FROM sold FULL JOIN wages USING (year, month)
