, l AS (SELECT DISTINCT row_id, created_at FROM order_lines),
h AS (SELECT row_id, created_at, max(created_at) OVER (ORDER BY row_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_water FROM l)
SELECT row_id, created_at, high_water, CAST(date_diff('second', created_at, high_water) AS BIGINT) AS lateness_seconds
FROM h WHERE created_at IS NOT NULL AND date_diff('second', created_at, high_water) > 3600
