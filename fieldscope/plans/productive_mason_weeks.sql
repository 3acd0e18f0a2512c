-- Approved pay per mason and business week against the weekly bar times the week's Wednesdays.
WITH lines AS (
  SELECT DISTINCT ON (t.id) t.*,
    CASE WHEN t.country = 'Rwanda' THEN NULLIF(TRIM(t.territory), '')
         ELSE COALESCE(NULLIF(TRIM(l.branch_c), ''), NULLIF(TRIM(t.district), '')) END AS unit
  FROM timesheets t LEFT JOIN locations l ON t.location_id = l.id
  WHERE t.fivetran_deleted = false AND t.mason_id IS NOT NULL
),
pay AS (
  SELECT mason_id, country, CAST(date_trunc('month', end_date) AS DATE) AS month, CAST(LEAST(CEIL(day(end_date) / 7.0), 4) AS BIGINT) AS week_no,
    SUM(COALESCE(amount_of_payment, 0)) AS pay
  FROM lines
  WHERE country IS NOT NULL AND unit IS NOT NULL AND status = 'Approved' AND is_deleted = false AND end_date IS NOT NULL
  GROUP BY ALL
),
w AS (
  SELECT *, month + INTERVAL ((week_no - 1) * 7) DAY AS ws,
    CASE WHEN week_no = 4 THEN last_day(month) ELSE month + INTERVAL (week_no * 7 - 1) DAY END AS we
  FROM pay
)
SELECT mason_id, country, month, week_no, pay,
  (SELECT COUNT(*) FROM range(CAST(ws AS DATE), CAST(we AS DATE) + INTERVAL 1 DAY, INTERVAL 1 DAY) r(d) WHERE dayofweek(d) = 3) AS wednesdays,
  (SELECT COUNT(*) FROM range(CAST(ws AS DATE), CAST(we AS DATE) + INTERVAL 1 DAY, INTERVAL 1 DAY) r(d) WHERE dayofweek(d) = 3)
    * CASE country WHEN 'Rwanda' THEN 25000.0 WHEN 'Uganda' THEN 62500.0 WHEN 'Kenya' THEN 2500.0 END AS bar,
  pay >= (SELECT COUNT(*) FROM range(CAST(ws AS DATE), CAST(we AS DATE) + INTERVAL 1 DAY, INTERVAL 1 DAY) r(d) WHERE dayofweek(d) = 3)
    * CASE country WHEN 'Rwanda' THEN 25000.0 WHEN 'Uganda' THEN 62500.0 WHEN 'Kenya' THEN 2500.0 END AS productive
FROM w
