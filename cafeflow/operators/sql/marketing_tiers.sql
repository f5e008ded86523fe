SELECT item_name, item_cat, CAST(SUM(quantity) AS BIGINT) AS total_quantity_sold,
  CASE WHEN SUM(quantity) >= 30 THEN 'Top Seller - Focus Marketing' WHEN SUM(quantity) >= 20 THEN 'Moderate Seller - Some Marketing'
       ELSE 'Low Seller - Little or No Marketing' END AS marketing_recommendation
FROM sales GROUP BY item_name, item_cat
