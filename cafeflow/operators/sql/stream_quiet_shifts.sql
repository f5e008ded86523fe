, latest AS (SELECT max(created_at) AS latest FROM order_lines),
shifts AS (SELECT DISTINCT r.shift_id, CAST(r.date AS DATE) AS shift_date, CAST(r.date AS DATE) + to_seconds(s.start_sec) AS b,
  least((SELECT latest FROM latest), CAST(r.date AS DATE) + to_seconds(s.end_sec + CASE WHEN s.end_sec > s.start_sec THEN 0 ELSE 86400 END)) AS e
  FROM rota r JOIN shift_s s ON r.shift_id = s.shift_id),
running AS (SELECT * FROM shifts WHERE b < e),
points AS (SELECT shift_id, shift_date, b AS t FROM running UNION SELECT shift_id, shift_date, e FROM running
  UNION SELECT s.shift_id, s.shift_date, o.created_at FROM running s JOIN order_lines o ON o.created_at > s.b AND o.created_at < s.e),
stretches AS (SELECT shift_id, shift_date, lag(t) OVER (PARTITION BY shift_id, shift_date ORDER BY t) AS quiet_from, t AS quiet_to FROM points)
SELECT shift_id, shift_date, quiet_from, quiet_to FROM stretches WHERE quiet_to - quiet_from >= INTERVAL 60 MINUTE
