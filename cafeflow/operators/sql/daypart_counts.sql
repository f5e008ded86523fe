, b AS (SELECT CASE WHEN hour(created_at) BETWEEN 5 AND 10 THEN 'Morning' WHEN hour(created_at) BETWEEN 12 AND 15 THEN 'Afternoon'
                    WHEN hour(created_at) BETWEEN 17 AND 19 THEN 'Evening' ELSE 'Other' END AS p FROM lines)
SELECT p AS order_period, COUNT(*) AS order_count FROM b GROUP BY p
UNION ALL SELECT 'Total', COUNT(*) FROM b
