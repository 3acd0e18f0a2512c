-- Share of each month a sales officer was available, from January 2024 to 2026-10-15.
WITH s AS (
  SELECT id, hire_date_c FROM staff
  WHERE staff_position_c IN ('CSO', 'Customer Sales Officer')
    AND (hire_date_c IS NULL OR hire_date_c <= DATE '2026-10-15')
),
m AS (
  SELECT s.id, s.hire_date_c, CAST(mo AS DATE) AS month
  FROM s, range(DATE '2024-01-01', DATE '2026-10-02', INTERVAL 1 MONTH) r(mo)
  WHERE CAST(mo AS DATE) >= COALESCE(CAST(date_trunc('month', s.hire_date_c) AS DATE), DATE '2024-01-01')
),
d AS (
  SELECT id, month,
    GREATEST(CAST(date_diff('day',
      CASE WHEN date_trunc('month', hire_date_c) = month THEN hire_date_c ELSE month END,
      LEAST(CAST(last_day(month) AS DATE), DATE '2026-10-15')) AS BIGINT) + 1, 1) AS days_available,
    CAST(day(last_day(month)) AS BIGINT) AS days_in_month
  FROM m
)
SELECT id AS cso_id, month, days_available, days_in_month,
  LEAST(days_available / days_in_month, 1.0) AS tenure_ratio,
  LEAST(days_available / days_in_month, 1.0) < 0.999 AS part_month
FROM d
