-- Approved share of timesheet lines per country and business week of end date.
WITH lines AS (
  SELECT DISTINCT ON (id) * FROM timesheets
  WHERE fivetran_deleted = false AND is_deleted = false AND end_date IS NOT NULL AND country IS NOT NULL
)
SELECT country, CAST(date_trunc('month', end_date) AS DATE) AS month,
  CAST(LEAST(CEIL(day(end_date) / 7.0), 4) AS BIGINT) AS week_no,
  COUNT(*) AS lines, COUNT(*) FILTER (WHERE status = 'Approved') AS approved,
  COUNT(*) FILTER (WHERE status = 'Approved') / COUNT(*) AS approval_rate
FROM lines GROUP BY ALL
