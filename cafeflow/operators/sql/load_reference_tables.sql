SELECT 'menu_items' AS table_name, (SELECT COUNT(*) FROM menu_items) AS rows_read, (SELECT COUNT(DISTINCT item_id) FROM menu_items) AS distinct_keys,
  (SELECT COUNT(*) FROM menu_items WHERE item_id IS NULL) AS null_keys,
  (SELECT COUNT(*) FROM (SELECT item_id FROM menu_items WHERE item_id IS NOT NULL GROUP BY item_id HAVING COUNT(*) > 1)) AS duplicate_keys
UNION ALL
SELECT 'shift' AS table_name, (SELECT COUNT(*) FROM shift) AS rows_read, (SELECT COUNT(DISTINCT shift_id) FROM shift) AS distinct_keys,
  (SELECT COUNT(*) FROM shift WHERE shift_id IS NULL) AS null_keys,
  (SELECT COUNT(*) FROM (SELECT shift_id FROM shift WHERE shift_id IS NOT NULL GROUP BY shift_id HAVING COUNT(*) > 1)) AS duplicate_keys
UNION ALL
SELECT 'staff' AS table_name, (SELECT COUNT(*) FROM staff) AS rows_read, (SELECT COUNT(DISTINCT staff_id) FROM staff) AS distinct_keys,
  (SELECT COUNT(*) FROM staff WHERE staff_id IS NULL) AS null_keys,
  (SELECT COUNT(*) FROM (SELECT staff_id FROM staff WHERE staff_id IS NOT NULL GROUP BY staff_id HAVING COUNT(*) > 1)) AS duplicate_keys
UNION ALL
SELECT 'rota' AS table_name, (SELECT COUNT(*) FROM rota) AS rows_read, (SELECT COUNT(DISTINCT row_id) FROM rota) AS distinct_keys,
  (SELECT COUNT(*) FROM rota WHERE row_id IS NULL) AS null_keys,
  (SELECT COUNT(*) FROM (SELECT row_id FROM rota WHERE row_id IS NOT NULL GROUP BY row_id HAVING COUNT(*) > 1)) AS duplicate_keys
UNION ALL
SELECT 'ingredients' AS table_name, (SELECT COUNT(*) FROM ingredients) AS rows_read, (SELECT COUNT(DISTINCT ing_id) FROM ingredients) AS distinct_keys,
  (SELECT COUNT(*) FROM ingredients WHERE ing_id IS NULL) AS null_keys,
  (SELECT COUNT(*) FROM (SELECT ing_id FROM ingredients WHERE ing_id IS NOT NULL GROUP BY ing_id HAVING COUNT(*) > 1)) AS duplicate_keys
UNION ALL
SELECT 'inventory' AS table_name, (SELECT COUNT(*) FROM inventory) AS rows_read, (SELECT COUNT(DISTINCT inv_id) FROM inventory) AS distinct_keys,
  (SELECT COUNT(*) FROM inventory WHERE inv_id IS NULL) AS null_keys,
  (SELECT COUNT(*) FROM (SELECT inv_id FROM inventory WHERE inv_id IS NOT NULL GROUP BY inv_id HAVING COUNT(*) > 1)) AS duplicate_keys
UNION ALL
SELECT 'recipe' AS table_name, (SELECT COUNT(*) FROM recipe) AS rows_read, (SELECT COUNT(DISTINCT row_id) FROM recipe) AS distinct_keys,
  (SELECT COUNT(*) FROM recipe WHERE row_id IS NULL) AS null_keys,
  (SELECT COUNT(*) FROM (SELECT row_id FROM recipe WHERE row_id IS NOT NULL GROUP BY row_id HAVING COUNT(*) > 1)) AS duplicate_keys
