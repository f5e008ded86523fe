, n AS (SELECT DISTINCT cust_name, CAST(year(created_at) AS INT) AS year, CAST(month(created_at) AS INT) AS month FROM lines
        WHERE cust_name IS NOT NULL AND created_at IS NOT NULL),
f AS (SELECT cust_name, min(year * 12 + month) AS first_ym FROM n GROUP BY 1)
SELECT year, month, COUNT(*) AS active, COUNT(*) FILTER (WHERE year * 12 + month = first_ym) AS new_customers,
  COUNT(*) - COUNT(*) FILTER (WHERE year * 12 + month = first_ym) AS returning_customers
FROM n JOIN f USING (cust_name) GROUP BY year, month
