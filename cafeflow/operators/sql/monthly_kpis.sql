, m AS (SELECT CAST(month(created_at) AS INT) AS month, SUM(revenue) AS rev, CAST(SUM(quantity) AS BIGINT) AS units,
               COUNT(DISTINCT order_id) AS o, CAST(round(SUM(revenue) * 100) AS HUGEINT) AS c
        FROM sales WHERE created_at IS NOT NULL GROUP BY 1)
SELECT month, CAST(rev AS DECIMAL(38,2)) AS revenue_per_month, units AS orders_per_month,
  CAST(CAST(CASE WHEN c >= 0 THEN (2 * c + o) // (2 * o) ELSE -((2 * (-c) + o) // (2 * o)) END AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS avg_order_value
FROM m ORDER BY month
