SELECT order_id, COUNT(*) AS line_count,
  CAST(COUNT(DISTINCT cust_name) + MAX(CASE WHEN cust_name IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS name_count,
  CAST(COUNT(DISTINCT created_at) + MAX(CASE WHEN created_at IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS time_count,
  MIN(created_at) AS first_time, MAX(created_at) AS last_time
FROM lines GROUP BY order_id HAVING name_count > 1 OR time_count > 1
