-- shared prefix: distinct lines, priced sales, worked rota rows
WITH lines AS (SELECT DISTINCT * FROM order_lines),
sales AS (
  SELECT l.*, m.item_name, m.item_cat, m.item_price, m.sku, l.quantity * m.item_price AS revenue
  FROM lines l JOIN menu_items m ON l.item_id = m.item_id),
shift_s AS (
  SELECT *,
    CAST(split_part(start_time, ':', 1) AS INT) * 3600 + CAST(split_part(start_time, ':', 2) AS INT) * 60 + CAST(split_part(start_time, ':', 3) AS INT) AS start_sec,
    CAST(split_part(end_time, ':', 1) AS INT) * 3600 + CAST(split_part(end_time, ':', 2) AS INT) * 60 + CAST(split_part(end_time, ':', 3) AS INT) AS end_sec
  FROM shift),
worked AS (
  SELECT r.row_id, r.rota_id, CAST(r.date AS DATE) AS date, r.shift_id, r.staff_id, s.start_time, s.end_time, s.start_sec, s.end_sec,
         s.end_sec - s.start_sec AS seconds, st.first_name, st.last_name, st.sal_per_hour
  FROM rota r JOIN shift_s s ON r.shift_id = s.shift_id JOIN staff st ON r.staff_id = st.staff_id),
timed_sales AS (
  SELECT *, CAST(created_at AS DATE) AS sale_date,
         hour(created_at) * 3600 + minute(created_at) * 60 + second(created_at) AS tod
  FROM sales WHERE created_at IS NOT NULL),
pairs AS (
  SELECT t.*, r.shift_id, r.staff_id, r.row_id AS rota_row
  FROM timed_sales t
  JOIN rota r ON CAST(r.date AS DATE) = t.sale_date
  JOIN shift_s s ON r.shift_id = s.shift_id AND t.tod BETWEEN s.start_sec AND s.end_sec),
usage AS (
  SELECT r.ing_id, CAST(SUM(s.quantity * r.quantity) AS BIGINT) AS total_usage,
         SUM(s.quantity * r.quantity) / (SELECT COUNT(DISTINCT CAST(created_at AS DATE)) FROM order_lines) AS daily_usage
  FROM sales s JOIN recipe r ON r.recipe_id = s.sku GROUP BY r.ing_id),
stock AS (
  SELECT i.ing_id, i.ing_name, i.ing_weight, i.ing_meas,
         CAST(COALESCE((SELECT SUM(v.quantity) FROM inventory v WHERE v.ing_id = i.ing_id), 0) * i.ing_weight AS BIGINT) AS stock_units
  FROM ingredients i)
