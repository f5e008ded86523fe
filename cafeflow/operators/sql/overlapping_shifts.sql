, r AS (SELECT DISTINCT CAST(r.date AS DATE) AS date, r.staff_id, r.shift_id, s.start_sec,
               CASE WHEN s.end_sec > s.start_sec THEN s.end_sec ELSE s.end_sec + 86400 END AS end_sec
        FROM rota r JOIN shift_s s ON r.shift_id = s.shift_id)
SELECT a.staff_id, a.date, a.shift_id AS first_shift_id, b.shift_id AS second_shift_id,
  CAST((least(a.end_sec, b.end_sec) - greatest(a.start_sec, b.start_sec)) // 60 AS BIGINT) AS overlap_minutes
FROM r a JOIN r b ON a.staff_id = b.staff_id AND a.date = b.date AND a.shift_id < b.shift_id
WHERE a.start_sec < b.end_sec AND b.start_sec < a.end_sec
