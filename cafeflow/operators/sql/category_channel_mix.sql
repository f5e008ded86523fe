SELECT item_cat, CASE WHEN lower(trim(in_or_out)) IS NULL OR lower(trim(in_or_out)) = '' THEN 'unknown' ELSE lower(trim(in_or_out)) END AS channel,
  COUNT(*) AS lines, CAST(SUM(quantity) AS BIGINT) AS units, CAST(SUM(revenue) AS DECIMAL(38,2)) AS revenue
FROM sales GROUP BY 1, 2
