-- Work facts at start date and approved pay facts at end date, placed in units.
WITH lines AS (
  SELECT DISTINCT ON (t.id) t.*,
    CASE WHEN t.country = 'Rwanda' THEN NULLIF(TRIM(t.territory), '')
         ELSE COALESCE(NULLIF(TRIM(l.branch_c), ''), NULLIF(TRIM(t.district), '')) END AS unit
  FROM timesheets t LEFT JOIN locations l ON t.location_id = l.id
  WHERE t.fivetran_deleted = false AND t.mason_id IS NOT NULL
)
SELECT id AS line_id, 'ts' AS kind, start_date AS event_date, mason_id, country, unit, CAST(NULL AS DOUBLE) AS amount
FROM lines WHERE country IS NOT NULL AND unit IS NOT NULL AND start_date IS NOT NULL
UNION ALL
SELECT id, 'pay', end_date, mason_id, country, unit, COALESCE(amount_of_payment, 0)
FROM lines WHERE country IS NOT NULL AND unit IS NOT NULL AND status = 'Approved' AND is_deleted = false AND end_date IS NOT NULL
