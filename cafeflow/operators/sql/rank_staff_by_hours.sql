, w AS (SELECT staff_id, first_name, last_name, CAST(date_trunc('week', date) AS DATE) AS week_start, SUM(seconds) / 3600.0 AS total_worked_hours
        FROM worked GROUP BY ALL)
SELECT staff_id, first_name, last_name, total_worked_hours,
  CAST(dense_rank() OVER (ORDER BY total_worked_hours DESC) AS INT) AS rank_top_working_employees
FROM w
