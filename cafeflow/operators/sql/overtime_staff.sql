SELECT staff_id, first_name, last_name, CAST(date_trunc('week', date) AS DATE) AS week_start, SUM(seconds) / 3600.0 AS total_worked_hours
FROM worked GROUP BY ALL HAVING SUM(seconds) / 3600.0 > 25
