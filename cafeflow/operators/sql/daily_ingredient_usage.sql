SELECT u.ing_id, i.ing_name, i.ing_meas, u.total_usage, u.daily_usage FROM usage u LEFT JOIN ingredients i ON u.ing_id = i.ing_id
