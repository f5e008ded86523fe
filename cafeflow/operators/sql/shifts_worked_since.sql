SELECT staff_id, COUNT(*) AS total_shift_worked FROM rota WHERE CAST(date AS DATE) >= DATE '2024-01-01' GROUP BY staff_id
