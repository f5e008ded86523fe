, h AS (SELECT staff_id, first_name, SUM(seconds) / 3600.0 AS hours FROM worked GROUP BY 1, 2)
SELECT o.staff_id AS overworked_id, o.first_name AS overworked_firstname, u.staff_id AS underworked_id, u.first_name AS underworked_firstname,
  'Consider Shift reallocation' AS suggestion
FROM h o, h u WHERE o.hours > 25 AND u.hours < 25
