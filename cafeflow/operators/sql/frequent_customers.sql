SELECT cust_name, CAST(month(created_at) AS INT) AS month, CAST(weekofyear(created_at) AS INT) AS week_of_year,
  CAST(floor((day(created_at) - 1) / 7) + 1 AS INT) AS week_of_month, COUNT(*) AS total_orders
FROM lines GROUP BY 1, 2, 3, 4 HAVING COUNT(*) >= 14
