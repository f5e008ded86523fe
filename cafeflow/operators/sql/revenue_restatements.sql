, f AS (SELECT file_name, line_no, nullif(trim(row_id), '') AS row_id, nullif(trim(order_id), '') AS order_id,
               replace(trim(created_at), 'T', ' ') AS created_at, nullif(trim(item_id), '') AS item_id, trim(quantity) AS quantity
        FROM order_feed),
v AS (SELECT TRY_CAST(row_id AS BIGINT) AS row_id, CAST(try_strptime(created_at, '%Y-%m-%d %H:%M:%S') AS DATE) AS sale_date, item_id,
             TRY_CAST(quantity AS INT) AS quantity, file_name, line_no,
             CAST(strptime(regexp_extract(file_name, '_([0-9]{8})_', 1), '%Y%m%d') AS DATE) AS export_date
      FROM f
      WHERE regexp_full_match(row_id, '-?[0-9]+') AND TRY_CAST(row_id AS BIGINT) IS NOT NULL AND order_id IS NOT NULL AND item_id IS NOT NULL
        AND regexp_full_match(quantity, '-?[0-9]+') AND TRY_CAST(quantity AS INT) IS NOT NULL
        AND regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
        AND try_strptime(created_at, '%Y-%m-%d %H:%M:%S') IS NOT NULL),
days AS (SELECT DISTINCT CAST(strptime(regexp_extract(file_name, '_([0-9]{8})_', 1), '%Y%m%d') AS DATE) AS as_of FROM order_feed
         UNION ALL SELECT DATE '0001-01-01'),
-- the whole merged table as of every export date
versions AS (
  SELECT as_of, row_id, CAST(created_at AS DATE) AS sale_date, item_id, quantity, '' AS file_name, -1 AS line_no FROM lines, days
  UNION ALL
  SELECT as_of, row_id, sale_date, item_id, quantity, file_name, line_no FROM v JOIN days ON export_date <= as_of),
merged AS (SELECT * FROM versions QUALIFY row_number() OVER (PARTITION BY as_of, row_id ORDER BY file_name DESC, line_no DESC) = 1),
totals AS (
  SELECT as_of, sale_date, COUNT(*) AS n, COALESCE(SUM(m.quantity * i.item_price), 0) AS revenue
  FROM merged m LEFT JOIN menu_items i ON i.item_id = m.item_id WHERE sale_date IS NOT NULL GROUP BY ALL),
dates AS (SELECT as_of, lag(as_of) OVER (ORDER BY as_of) AS before FROM days),
pairs_of_days AS (SELECT d.as_of, d.before, s.sale_date FROM dates d, (SELECT DISTINCT sale_date FROM totals) s WHERE d.before IS NOT NULL)
SELECT p.as_of AS export_date, p.sale_date, COALESCE(b.n, 0) AS lines_before, COALESCE(a.n, 0) AS lines_after,
       CAST(COALESCE(b.revenue, 0) AS DECIMAL(38,2)) AS revenue_before, CAST(COALESCE(a.revenue, 0) AS DECIMAL(38,2)) AS revenue_after
FROM pairs_of_days p
LEFT JOIN totals a ON a.as_of = p.as_of AND a.sale_date = p.sale_date
LEFT JOIN totals b ON b.as_of = p.before AND b.sale_date = p.sale_date
WHERE COALESCE(a.n, 0) <> COALESCE(b.n, 0) OR COALESCE(a.revenue, 0) <> COALESCE(b.revenue, 0)
