, u AS (SELECT item_id, item_name, item_cat, item_price, CAST(SUM(quantity) AS BIGINT) AS units FROM sales GROUP BY ALL),
r AS (SELECT *, CAST(units AS DOUBLE) / NULLIF(AVG(units) OVER (PARTITION BY item_cat), 0) AS demand_ratio FROM u),
a AS (SELECT *, CASE WHEN demand_ratio >= 1.2 THEN 'Raise' WHEN demand_ratio <= 0.8 THEN 'Cut' ELSE 'Hold' END AS action FROM r)
SELECT item_id, item_name, item_cat, units, demand_ratio, action, item_price,
  CAST(CASE action WHEN 'Raise' THEN round(item_price * 1.05, 2) WHEN 'Cut' THEN round(item_price * 0.95, 2) ELSE item_price END AS DECIMAL(12,2)) AS new_price
FROM a
