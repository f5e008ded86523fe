, w AS (SELECT CAST(date_trunc('week', CAST(created_at AS DATE)) AS DATE) AS week_start, COUNT(*) AS lines, CAST(SUM(revenue) AS DECIMAL(38,2)) AS revenue
        FROM sales WHERE created_at IS NOT NULL GROUP BY 1)
SELECT w.week_start, w.lines, w.revenue, p.revenue AS prev_revenue,
  CAST(w.revenue - p.revenue AS DOUBLE) / NULLIF(CAST(p.revenue AS DOUBLE), 0) AS change_pct
FROM w LEFT JOIN w p ON p.week_start = w.week_start - INTERVAL 7 DAY
