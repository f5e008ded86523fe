SELECT item_id, item_name, item_cat, item_size, item_price FROM menu_items m
WHERE NOT EXISTS (SELECT 1 FROM order_lines l WHERE l.item_id = m.item_id)
