, h AS (SELECT sale_date, CAST(hour(created_at) AS INT) AS hour, COUNT(*) AS lines, CAST(SUM(revenue) AS DECIMAL(38,2)) AS revenue
        FROM timed_sales GROUP BY 1, 2),
duty AS (SELECT h.sale_date, h.hour, COUNT(r.row_id) AS staff_on_duty
         FROM h LEFT JOIN (rota r JOIN shift_s s ON r.shift_id = s.shift_id)
           ON CAST(r.date AS DATE) = h.sale_date AND s.start_sec <= h.hour * 3600 AND s.end_sec >= (h.hour + 1) * 3600
         GROUP BY 1, 2)
SELECT h.sale_date, h.hour, h.lines, h.revenue, d.staff_on_duty,
  CAST(h.revenue AS DOUBLE) / NULLIF(d.staff_on_duty, 0) AS revenue_per_staff
FROM h JOIN duty d USING (sale_date, hour)
