, d AS (SELECT DISTINCT r.shift_id, CAST(r.date AS DATE) AS shift_date FROM rota r JOIN shift s ON r.shift_id = s.shift_id),
c AS (SELECT shift_id, date AS shift_date, CAST(SUM(seconds * sal_per_hour) AS DOUBLE) / 3600.0 AS labour_cost FROM worked GROUP BY 1, 2),
x AS (SELECT DISTINCT row_id, shift_id, sale_date, revenue FROM pairs),
v AS (SELECT shift_id, sale_date AS shift_date, CAST(SUM(revenue) AS DOUBLE) AS revenue FROM x GROUP BY 1, 2)
SELECT d.shift_id, d.shift_date, c.labour_cost, COALESCE(v.revenue, 0.0) AS revenue,
  c.labour_cost / NULLIF(COALESCE(v.revenue, 0.0), 0) AS cost_ratio
FROM d LEFT JOIN c USING (shift_id, shift_date) LEFT JOIN v USING (shift_id, shift_date)
