, f AS (SELECT file_name, line_no, nullif(trim(row_id), '') AS row_id, nullif(trim(order_id), '') AS order_id,
               nullif(trim(created_at), '') AS created_at, nullif(trim(item_id), '') AS item_id, nullif(trim(quantity), '') AS quantity,
               nullif(trim(cust_name), '') AS cust_name, nullif(trim(in_or_out), '') AS in_or_out
        FROM order_feed),
g AS (SELECT * FROM f WHERE NOT (coalesce(row_id = 'row_id', false)
        OR (row_id IS NULL AND order_id IS NULL AND created_at IS NULL AND item_id IS NULL AND quantity IS NULL AND cust_name IS NULL AND in_or_out IS NULL))),
chk AS (SELECT *, CASE
    WHEN NOT regexp_full_match(coalesce(row_id, ''), '-?[0-9]+') OR TRY_CAST(row_id AS BIGINT) IS NULL THEN 'bad row_id'
    WHEN order_id IS NULL THEN 'missing order_id'
    WHEN NOT regexp_full_match(coalesce(created_at, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
         OR try_strptime(replace(created_at, 'T', ' '), '%Y-%m-%d %H:%M:%S') IS NULL THEN 'bad created_at'
    WHEN item_id IS NULL THEN 'missing item_id'
    WHEN NOT regexp_full_match(coalesce(quantity, ''), '-?[0-9]+') OR TRY_CAST(quantity AS INT) IS NULL THEN 'bad quantity'
  END AS reason FROM g)
SELECT file_name, reason, COUNT(*) AS lines FROM chk WHERE reason IS NOT NULL GROUP BY 1, 2
