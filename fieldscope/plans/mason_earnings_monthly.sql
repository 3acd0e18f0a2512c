-- Masons paid, pay and masons at the monthly bar per country and month.
WITH lines AS (
  SELECT DISTINCT ON (id) * FROM timesheets
  WHERE status = 'Approved' AND is_deleted = false AND fivetran_deleted = false
    AND mason_id IS NOT NULL AND end_date IS NOT NULL AND country IN ('Rwanda', 'Uganda', 'Kenya')
),
pay AS (
  SELECT country, CAST(date_trunc('month', end_date) AS DATE) AS month, mason_id, SUM(COALESCE(amount_of_payment, 0)) AS pay
  FROM lines GROUP BY ALL
),
wed AS (
  SELECT DISTINCT month,
    (SELECT COUNT(*) FROM range(month, CAST(last_day(month) AS DATE) + INTERVAL 1 DAY, INTERVAL 1 DAY) r(d) WHERE dayofweek(d) = 3) AS wednesdays
  FROM pay
)
SELECT p.country, p.month,
  COUNT(*) FILTER (WHERE pay > 0) AS masons_paid,
  SUM(pay) AS total_pay,
  SUM(pay) / NULLIF(COUNT(*) FILTER (WHERE pay > 0), 0) AS avg_pay,
  w.wednesdays,
  w.wednesdays * CASE p.country WHEN 'Rwanda' THEN 25000.0 WHEN 'Uganda' THEN 62500.0 WHEN 'Kenya' THEN 2500.0 END AS bar,
  COUNT(*) FILTER (WHERE pay >= w.wednesdays * CASE p.country WHEN 'Rwanda' THEN 25000.0 WHEN 'Uganda' THEN 62500.0 WHEN 'Kenya' THEN 2500.0 END) AS masons_at_bar
FROM pay p JOIN wed w USING (month)
GROUP BY p.country, p.month, w.wednesdays
