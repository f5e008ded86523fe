SELECT item_name, item_id, CAST(SUM(quantity) AS BIGINT) AS quantity_sold, CAST(SUM(revenue) AS DECIMAL(38,2)) AS revenue_contribution
FROM sales GROUP BY item_id, item_name ORDER BY quantity_sold DESC NULLS LAST, item_id LIMIT 5
