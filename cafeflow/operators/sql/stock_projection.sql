, b AS (SELECT s.ing_id, s.stock_units, u.daily_usage,
               CASE WHEN s.stock_units <= 0 THEN 0 ELSE least(30, CAST(ceil(s.stock_units / u.daily_usage) AS BIGINT)) END AS last_day
        FROM stock s JOIN usage u ON s.ing_id = u.ing_id WHERE s.stock_units IS NOT NULL AND u.daily_usage > 0)
SELECT ing_id, CAST(g.day AS INT) AS day, greatest(0.0, stock_units - g.day * daily_usage) AS stock_left
FROM b, LATERAL (SELECT unnest(range(0, last_day + 1)) AS day) g
