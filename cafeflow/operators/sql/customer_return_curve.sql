, days AS (SELECT DISTINCT cust_name, CAST(created_at AS DATE) AS d FROM order_lines WHERE cust_name IS NOT NULL AND created_at IS NOT NULL),
cases AS (SELECT d, lead(d) OVER (PARTITION BY cust_name ORDER BY d) AS back, (SELECT max(CAST(created_at AS DATE)) FROM order_lines) AS latest FROM days),
lengths AS (SELECT CAST(coalesce(back, latest) - d AS INT) AS days, back IS NOT NULL AS returned FROM cases),
risk AS (SELECT r.days, (SELECT COUNT(*) FROM lengths l WHERE l.days >= r.days) AS at_risk, COUNT(*) AS returned FROM lengths r WHERE returned GROUP BY r.days)
SELECT days, at_risk, returned, product(1 - returned / at_risk) OVER (ORDER BY days) AS share_away FROM risk
