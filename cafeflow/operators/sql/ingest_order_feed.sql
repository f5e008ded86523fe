, f AS (SELECT file_name, line_no, nullif(trim(row_id), '') AS row_id, nullif(trim(order_id), '') AS order_id,
               nullif(trim(created_at), '') AS created_at, nullif(trim(item_id), '') AS item_id, nullif(trim(quantity), '') AS quantity,
               nullif(trim(cust_name), '') AS cust_name, nullif(trim(in_or_out), '') AS in_or_out
        FROM order_feed),
g AS (SELECT * FROM f WHERE NOT (coalesce(row_id = 'row_id', false)
        OR (row_id IS NULL AND order_id IS NULL AND created_at IS NULL AND item_id IS NULL AND quantity IS NULL AND cust_name IS NULL AND in_or_out IS NULL)))
SELECT CAST(row_id AS BIGINT) AS row_id, order_id, CAST(try_strptime(replace(created_at, 'T', ' '), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS created_at,
  item_id, CAST(quantity AS INT) AS quantity, cust_name, lower(in_or_out) AS in_or_out, file_name, line_no
FROM g
WHERE regexp_full_match(row_id, '-?[0-9]+') AND TRY_CAST(row_id AS BIGINT) IS NOT NULL
  AND order_id IS NOT NULL AND item_id IS NOT NULL
  AND regexp_full_match(quantity, '-?[0-9]+') AND TRY_CAST(quantity AS INT) IS NOT NULL
  AND regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
  AND try_strptime(replace(created_at, 'T', ' '), '%Y-%m-%d %H:%M:%S') IS NOT NULL
