SELECT s.ing_id, s.ing_name, u.daily_usage, s.stock_units, u.daily_usage * 10 AS reorder_point,
  s.stock_units < u.daily_usage * 10 AS reorder,
  CASE WHEN s.stock_units < u.daily_usage * 10 THEN CAST(ceil((u.daily_usage * 10 - s.stock_units) / s.ing_weight) AS BIGINT)
       WHEN s.stock_units >= u.daily_usage * 10 THEN CAST(0 AS BIGINT) END AS packs_to_order
FROM stock s JOIN usage u ON s.ing_id = u.ing_id WHERE u.daily_usage > 0
