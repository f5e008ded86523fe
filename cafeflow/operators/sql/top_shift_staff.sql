, t AS (SELECT shift_id, sale_date, SUM(revenue) AS total FROM pairs GROUP BY 1, 2),
best AS (SELECT * FROM t WHERE total = (SELECT max(total) FROM t))
SELECT r.shift_id, r.staff_id, b.sale_date AS shift_date, CAST(b.total AS DECIMAL(38,2)) AS total_shift_revenue
FROM best b JOIN rota r ON r.shift_id = b.shift_id AND CAST(r.date AS DATE) = b.sale_date
