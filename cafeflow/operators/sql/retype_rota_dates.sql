SELECT row_id, rota_id, CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS date, shift_id, staff_id FROM rota
