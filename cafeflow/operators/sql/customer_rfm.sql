, ref_day AS (SELECT CAST(max(created_at) AS DATE) + 1 AS d FROM lines)
SELECT l.cust_name, max(l.created_at) AS last_purchase,
  CAST(date_diff('day', CAST(max(l.created_at) AS DATE), (SELECT d FROM ref_day)) AS INT) AS recency_days,
  COUNT(DISTINCT l.order_id) AS orders, COUNT(*) AS lines, CAST(SUM(l.quantity * m.item_price) AS DECIMAL(38,2)) AS spend
FROM lines l LEFT JOIN menu_items m ON l.item_id = m.item_id
WHERE l.cust_name IS NOT NULL GROUP BY l.cust_name
