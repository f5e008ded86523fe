, l AS (SELECT DISTINCT row_id, cust_name, created_at, order_id FROM order_lines WHERE cust_name IS NOT NULL AND created_at IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(created_at) OVER w IS NULL OR created_at - lag(created_at) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS brk
      FROM l WINDOW w AS (PARTITION BY cust_name ORDER BY created_at, row_id)),
s AS (SELECT *, SUM(brk) OVER (PARTITION BY cust_name ORDER BY created_at, row_id ROWS UNBOUNDED PRECEDING) AS vid FROM g)
SELECT cust_name, min(created_at) AS visit_start, max(created_at) AS visit_end, COUNT(*) AS lines, COUNT(DISTINCT order_id) AS orders
FROM s GROUP BY cust_name, vid
