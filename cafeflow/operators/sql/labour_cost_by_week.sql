SELECT staff_id, CAST(date_trunc('week', date) AS DATE) AS week_start, SUM(seconds) / 3600.0 AS total_worked_hours, sal_per_hour,
  SUM(seconds) / 3600.0 * CAST(sal_per_hour AS DOUBLE) AS labour_cost
FROM worked GROUP BY staff_id, week_start, sal_per_hour
