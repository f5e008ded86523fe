SELECT item_cat AS profitable_category,
  CAST(SUM(CASE WHEN in_or_out = 'out' THEN quantity ELSE 0 END) AS BIGINT) AS quantity_sold_out,
  CAST(SUM(CASE WHEN in_or_out = 'in' THEN quantity ELSE 0 END) AS BIGINT) AS quantity_sold_in,
  CAST(SUM(quantity) AS BIGINT) AS total_quantity_sold, CAST(SUM(revenue) AS DECIMAL(38,2)) AS revenue_per_category
FROM sales GROUP BY item_cat ORDER BY total_quantity_sold DESC NULLS LAST, item_cat ASC NULLS LAST LIMIT 1
