SELECT CAST(hour(created_at) AS INT) AS busiest_hours, CAST(SUM(revenue) AS DECIMAL(38,2)) AS total_sales
FROM sales GROUP BY 1 ORDER BY 2 DESC
