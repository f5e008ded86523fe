, cells AS (SELECT order_id, CAST(date_trunc('month', created_at) AS DATE) AS month, item_cat, coalesce(nullif(lower(trim(in_or_out)), ''), 'unknown') AS channel,
  CASE WHEN hour(created_at) BETWEEN 5 AND 10 THEN 'Morning' WHEN hour(created_at) BETWEEN 12 AND 15 THEN 'Afternoon'
       WHEN hour(created_at) BETWEEN 17 AND 19 THEN 'Evening' ELSE 'Other' END AS daypart, quantity, revenue FROM sales)
SELECT concat_ws(',', CASE WHEN grouping(month) = 0 THEN 'month' END, CASE WHEN grouping(item_cat) = 0 THEN 'item_cat' END,
                 CASE WHEN grouping(channel) = 0 THEN 'channel' END, CASE WHEN grouping(daypart) = 0 THEN 'daypart' END) AS level,
  month, item_cat, channel, daypart, COUNT(*) AS lines, COUNT(DISTINCT order_id) AS orders, CAST(SUM(quantity) AS BIGINT) AS units, CAST(SUM(revenue) AS DECIMAL(38,2)) AS revenue
FROM cells GROUP BY CUBE (month, item_cat, channel, daypart)
