SELECT CAST(created_at AS DATE) AS sale_date,
  CASE WHEN hour(created_at) BETWEEN 5 AND 10 THEN 'Morning' WHEN hour(created_at) BETWEEN 12 AND 15 THEN 'Afternoon'
       WHEN hour(created_at) BETWEEN 17 AND 19 THEN 'Evening' ELSE 'Other' END AS order_period,
  COUNT(*) AS order_count
FROM lines WHERE created_at IS NOT NULL GROUP BY 1, 2
