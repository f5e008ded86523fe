SELECT s.ing_id, s.ing_name, s.stock_units, u.daily_usage,
  CAST(ceil(s.stock_units / NULLIF(u.daily_usage, 0)) AS BIGINT) AS days_left
FROM stock s LEFT JOIN usage u ON s.ing_id = u.ing_id
