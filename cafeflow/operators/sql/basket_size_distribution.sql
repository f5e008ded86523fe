, o AS (SELECT order_id, COUNT(*) AS n, SUM(quantity) AS u FROM lines GROUP BY order_id)
SELECT n AS basket_lines, COUNT(*) AS orders, CAST(SUM(u) AS BIGINT) AS units, COUNT(*) / (SELECT COUNT(*) FROM o) AS share
FROM o GROUP BY n
