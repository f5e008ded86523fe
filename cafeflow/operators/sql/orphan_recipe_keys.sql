SELECT 'recipe_id' AS key_kind, recipe_id AS key_value, COUNT(*) AS recipe_rows FROM recipe
WHERE recipe_id NOT IN (SELECT sku FROM menu_items) GROUP BY recipe_id
UNION ALL
SELECT 'ing_id', ing_id, COUNT(*) FROM recipe WHERE ing_id NOT IN (SELECT ing_id FROM ingredients) GROUP BY ing_id
