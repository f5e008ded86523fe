SELECT 'staff_id' AS key_kind, staff_id AS key_value, COUNT(*) AS rota_rows FROM rota
WHERE staff_id NOT IN (SELECT staff_id FROM staff) GROUP BY staff_id
UNION ALL
SELECT 'shift_id', shift_id, COUNT(*) FROM rota WHERE shift_id NOT IN (SELECT shift_id FROM shift) GROUP BY shift_id
