-- Masons to hire per Rwandan territory, district, manager and country by month, never netted.
WITH latest AS (
  SELECT territory, COALESCE(district, 'Unknown') AS district, COALESCE(manager, 'Unassigned') AS manager,
    ROW_NUMBER() OVER (PARTITION BY territory ORDER BY month DESC, COALESCE(district, 'Unknown'), COALESCE(manager, 'Unassigned')) AS rn
  FROM territory_targets
),
bridge AS (
  SELECT 'territory' AS level, territory AS name, territory AS unit FROM latest WHERE rn = 1
  UNION ALL SELECT 'district', district, territory FROM latest WHERE rn = 1
  UNION ALL SELECT 'manager', manager, territory FROM latest WHERE rn = 1
  UNION ALL SELECT 'country', 'Rwanda', territory FROM latest WHERE rn = 1
),
lines AS (
  SELECT DISTINCT ON (id) * FROM timesheets WHERE fivetran_deleted = false AND mason_id IS NOT NULL AND country = 'Rwanda'
),
work AS (
  SELECT DISTINCT NULLIF(TRIM(territory), '') AS unit, CAST(date_trunc('month', start_date) AS DATE) AS month, mason_id
  FROM lines WHERE start_date IS NOT NULL AND NULLIF(TRIM(territory), '') IS NOT NULL
),
unit_rows AS (
  SELECT COALESCE(w.unit, t.territory) AS unit, COALESCE(w.month, t.month) AS month, t.min_productive_masons AS required,
    CASE WHEN t.min_productive_masons IS NULL THEN NULL ELSE GREATEST(t.min_productive_masons - COALESCE(w.working, 0), 0) END AS shortfall
  FROM (SELECT unit, month, COUNT(*) AS working FROM work GROUP BY ALL) w
  FULL OUTER JOIN territory_targets t ON t.territory = w.unit AND t.month = w.month
),
u AS (
  SELECT b.level, b.name, r.month, SUM(r.required) AS masons_required, SUM(r.shortfall) AS masons_to_hire,
    COUNT(*) FILTER (WHERE r.shortfall > 0) AS units_short
  FROM unit_rows r JOIN bridge b ON b.unit = r.unit GROUP BY ALL
),
p AS (
  SELECT b.level, b.name, w.month, COUNT(DISTINCT w.mason_id) AS masons_working
  FROM work w JOIN bridge b ON b.unit = w.unit GROUP BY ALL
)
SELECT u.level, u.name, u.month, u.masons_required, COALESCE(p.masons_working, 0) AS masons_working, u.masons_to_hire,
  u.units_short
FROM u LEFT JOIN p USING (level, name, month)
