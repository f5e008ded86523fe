, duty AS (SELECT DISTINCT staff_id, date + to_seconds(start_sec) AS b, date + to_seconds(end_sec + CASE WHEN end_sec > start_sec THEN 0 ELSE 86400 END) AS e FROM worked),
cuts AS (SELECT DISTINCT t FROM (SELECT b AS t FROM duty UNION SELECT e FROM duty UNION SELECT date_trunc('day', e) FROM duty UNION SELECT date_trunc('day', b) + INTERVAL 1 DAY FROM duty)),
slots AS (SELECT t AS b, lead(t) OVER (ORDER BY t) AS e FROM cuts),
counts AS (SELECT s.b, s.e, CAST(s.b AS DATE) AS duty_date, COUNT(DISTINCT d.staff_id) AS n FROM slots s JOIN duty d ON d.b <= s.b AND d.e >= s.e GROUP BY s.b, s.e),
peaks AS (SELECT duty_date, max(n) AS peak FROM counts GROUP BY duty_date)
SELECT c.duty_date, max(n) AS peak_staff, min(c.b) AS peak_from, SUM(epoch(c.e) - epoch(c.b)) / 60.0 AS peak_minutes
FROM counts c JOIN peaks p ON c.duty_date = p.duty_date AND c.n = p.peak GROUP BY c.duty_date
