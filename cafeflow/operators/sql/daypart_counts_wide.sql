, h AS (SELECT hour(created_at) AS h FROM lines)
SELECT COUNT(*) FILTER (WHERE h BETWEEN 5 AND 10) AS morning, COUNT(*) FILTER (WHERE h BETWEEN 12 AND 15) AS afternoon,
       COUNT(*) FILTER (WHERE h BETWEEN 17 AND 19) AS evening,
       COUNT(*) FILTER (WHERE h IS NOT NULL AND NOT (h BETWEEN 5 AND 10 OR h BETWEEN 12 AND 15 OR h BETWEEN 17 AND 19)) AS other,
       COUNT(h) AS total
FROM h
