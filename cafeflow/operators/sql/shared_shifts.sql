SELECT shift_id, date, start_time, end_time,
  string_agg(first_name || ' ' || last_name, ' | ' ORDER BY first_name || ' ' || last_name) AS employees, COUNT(*) AS employees_count
FROM worked GROUP BY shift_id, date, start_time, end_time HAVING COUNT(*) >= 2
