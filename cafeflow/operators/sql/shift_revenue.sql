, d AS (SELECT r.shift_id, CAST(r.date AS DATE) AS shift_date, COUNT(*) AS staff_rows FROM rota r JOIN shift s ON r.shift_id = s.shift_id GROUP BY 1, 2),
x AS (SELECT DISTINCT row_id, shift_id, sale_date, revenue FROM pairs)
SELECT d.shift_id, d.shift_date, d.staff_rows, COUNT(x.row_id) AS lines, CAST(COALESCE(SUM(x.revenue), 0) AS DECIMAL(38,2)) AS total_revenue
FROM d LEFT JOIN x ON x.shift_id = d.shift_id AND x.sale_date = d.shift_date GROUP BY 1, 2, 3
