, s AS (SELECT staff_id, COUNT(DISTINCT order_id) AS total_orders, CAST(SUM(quantity) AS BIGINT) AS total_quantity,
               CAST(SUM(revenue) AS DECIMAL(38,2)) AS total_revenue, CAST(SUM(item_price) AS DOUBLE) / COUNT(item_price) AS avg_item_price
        FROM pairs GROUP BY staff_id)
SELECT *, CAST(rank() OVER (ORDER BY total_revenue DESC NULLS FIRST) AS INT) AS revenue_rank FROM s
