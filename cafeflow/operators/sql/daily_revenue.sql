SELECT CAST(l.created_at AS DATE) AS sale_date, COUNT(*) AS lines, COUNT(DISTINCT l.order_id) AS orders, CAST(SUM(l.quantity) AS BIGINT) AS units,
  CAST(SUM(l.quantity * m.item_price) AS DECIMAL(38,2)) AS revenue, COUNT(*) FILTER (WHERE m.item_id IS NULL) AS unknown_item_lines
FROM lines l LEFT JOIN menu_items m ON l.item_id = m.item_id WHERE l.created_at IS NOT NULL GROUP BY 1
