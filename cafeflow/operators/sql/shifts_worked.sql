SELECT staff_id, COUNT(*) AS total_shift_worked FROM rota GROUP BY staff_id
