SELECT date_trunc('hour', l.created_at) AS window_start, date_trunc('hour', l.created_at) + INTERVAL 1 HOUR AS window_end,
  COUNT(*) AS lines, COUNT(m.item_id) AS priced_lines, CAST(SUM(l.quantity * m.item_price) AS DECIMAL(38,2)) AS revenue
FROM lines l LEFT JOIN menu_items m ON l.item_id = m.item_id WHERE l.created_at IS NOT NULL GROUP BY 1, 2
