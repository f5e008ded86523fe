, cal AS (SELECT CAST(d AS DATE) AS date FROM generate_series((SELECT min(CAST(date AS DATE)) FROM rota), (SELECT max(CAST(date AS DATE)) FROM rota), INTERVAL 1 DAY) t(d)),
slots AS (SELECT s.shift_id, c.date, s.day_of_week, s.start_time, s.end_time FROM cal c JOIN shift s ON dayname(c.date) = s.day_of_week),
cnt AS (SELECT r.shift_id, CAST(r.date AS DATE) AS date, COUNT(*) AS n FROM rota r WHERE r.staff_id IN (SELECT staff_id FROM staff) GROUP BY 1, 2)
SELECT s.shift_id, s.date, s.day_of_week, s.start_time, s.end_time, CAST(COALESCE(c.n, 0) AS BIGINT) AS employees_count
FROM slots s LEFT JOIN cnt c ON s.shift_id = c.shift_id AND s.date = c.date WHERE COALESCE(c.n, 0) <= 1
