SELECT item_id, COUNT(*) AS lines, MIN(created_at) AS first_seen, MAX(created_at) AS last_seen
FROM lines WHERE item_id NOT IN (SELECT item_id FROM menu_items) GROUP BY item_id
