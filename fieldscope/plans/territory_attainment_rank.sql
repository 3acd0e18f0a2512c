-- Monthly rank of Rwandan territories on SQM-E built against target, with movement from the previous month.
WITH cap AS (
WITH places AS (
  SELECT v.id AS place_id, v.country_c AS p_country, v.district_c AS p_district,
    CASE WHEN v.country_c = 'Rwanda' THEN v.district_c
         WHEN v.country_c = 'Uganda' THEN NULLIF(TRIM(v.branch_c), '')
         WHEN v.country_c = 'Kenya' THEN COALESCE(NULLIF(TRIM(v.branch_c), ''), NULLIF(TRIM(v.district_c), '')) END AS p_branch,
    CASE WHEN v.country_c = 'Rwanda' THEN s.territory_c END AS p_territory
  FROM locations v LEFT JOIN locations s ON v.sector_c = s.id
),
b AS (
  SELECT CAST(date_trunc('month', c.date_associated_project_completed_c) AS DATE) AS month, p.p_territory AS territory,
    COUNT(*) AS builds_completed,
    CAST(ROUND(SUM(CAST(COALESCE(c.total_square_meters_c, 0) * CASE WHEN lower(COALESCE(c.product_interest_c, c.new_product_interest_c)) IS NULL
      OR lower(COALESCE(c.product_interest_c, c.new_product_interest_c)) LIKE '%floor%' THEN 1.0 ELSE 0.333 END AS DECIMAL(28,6)))) AS DOUBLE) AS sqme_built,
    MIN(p.p_district) AS district
  FROM contracts c JOIN places p ON c.umudugudu_c = p.place_id
  WHERE c._fivetran_deleted = false AND p.p_country = 'Rwanda' AND c.phase_c = '1'
    AND c.stage_name IS NOT NULL AND c.stage_name NOT IN ('Closed Lost', 'Houses meet criteria')
    AND c.date_associated_project_completed_c IS NOT NULL AND p.p_territory IS NOT NULL
  GROUP BY ALL
),
lines AS (
  SELECT DISTINCT ON (id) * FROM timesheets
  WHERE NOT COALESCE(fivetran_deleted, false) AND NOT COALESCE(is_deleted, false)
    AND country = 'Rwanda' AND mason_id IS NOT NULL AND end_date IS NOT NULL AND NULLIF(TRIM(territory), '') IS NOT NULL
),
m AS (
  SELECT CAST(date_trunc('month', end_date) AS DATE) AS month, TRIM(territory) AS territory,
    COUNT(DISTINCT mason_id) AS masons_active, CAST(ROUND(SUM(CAST(sqm AS DECIMAL(28,6)))) AS DOUBLE) AS mason_sqm
  FROM lines GROUP BY ALL
),
k AS (
  SELECT COALESCE(b.month, m.month) AS month, COALESCE(b.territory, m.territory) AS territory, b.district,
    COALESCE(b.builds_completed, 0) AS builds_completed, COALESCE(b.sqme_built, 0) AS sqme_built,
    COALESCE(m.masons_active, 0) AS masons_active, COALESCE(m.mason_sqm, 0) AS mason_sqm
  FROM b FULL OUTER JOIN m ON b.month = m.month AND b.territory = m.territory
)
SELECT k.month, k.territory, COALESCE(k.district, 'Unassigned') AS district, t.manager,
  k.builds_completed, k.sqme_built, k.masons_active, k.mason_sqm, t.territory IS NOT NULL AS has_targets,
  t.build_target, t.sqme_target, t.min_productive_masons AS min_masons,
  t.min_productive_masons - k.masons_active AS masons_short,
  k.builds_completed / NULLIF(k.masons_active, 0) AS builds_per_mason
FROM k LEFT JOIN territory_targets t ON t.territory = k.territory AND t.month = k.month
WHERE k.month <= DATE '2026-10-01'
),
e AS (SELECT month, territory, sqme_built / sqme_target AS attainment FROM cap WHERE sqme_target > 0),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY month ORDER BY attainment DESC, territory) AS rk FROM e)
SELECT r.month, r.territory, r.attainment, CAST(r.rk AS BIGINT) AS rank,
  CAST(CASE WHEN p.rk IS NOT NULL THEN p.rk - r.rk END AS BIGINT) AS movement
FROM r LEFT JOIN r p ON p.territory = r.territory AND p.month = CAST(r.month - INTERVAL 1 MONTH AS DATE)
