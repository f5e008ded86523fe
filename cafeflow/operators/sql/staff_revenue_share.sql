, x AS (SELECT DISTINCT row_id, shift_id, sale_date, revenue FROM pairs),
v AS (SELECT shift_id, sale_date, SUM(revenue) AS revenue FROM x GROUP BY 1, 2),
h AS (SELECT r.shift_id, CAST(r.date AS DATE) AS sale_date, COUNT(*) AS heads FROM rota r JOIN shift s ON r.shift_id = s.shift_id GROUP BY 1, 2)
SELECT r.staff_id, COUNT(*) AS shifts_with_sales, list_reduce(list_prepend(0.0, list_sort(list(CAST(v.revenue AS DOUBLE) / h.heads))), lambda a, x: a + x) AS revenue_share
FROM rota r JOIN shift s ON r.shift_id = s.shift_id
JOIN v ON v.shift_id = r.shift_id AND v.sale_date = CAST(r.date AS DATE)
JOIN h ON h.shift_id = r.shift_id AND h.sale_date = CAST(r.date AS DATE)
GROUP BY r.staff_id
