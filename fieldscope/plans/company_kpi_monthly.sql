-- Scored SQM-E built per country and completion month against the SQM-E budget, January 2024 to October 2026.
WITH classed AS (
  SELECT c.*, pt, CASE
      WHEN pt IS NULL THEN 'Unknown'
      WHEN lower(pt) LIKE '%repair%' OR pt IN ('Rescreed', 'Masking', 'Recompacting', 'Premium Redo') THEN 'Repair'
      WHEN lower(pt) LIKE '%paint%' THEN 'Paint'
      WHEN lower(pt) LIKE '%plaster%' THEN 'Plaster'
      WHEN lower(pt) LIKE '%floor%' OR pt IN ('Ubudehe 1 Subsidy', 'Ishema', 'Cluster', 'Damarara', 'Franchise', 'Free LOMA Full', 'Free LOMA Partial', 'Kwigira', 'Loan contract', 'LOMA Full Service', 'LOMA Partial Service', 'Pro Bono', 'Subcontract - Free LOMA Full', 'Subcontract - Free LOMA Partial', 'Subcontract - LOMA Full', 'Subcontract - LOMA Partial', 'Subcontract Institutional - Full LOMA', 'Subcontract Institutional - Partial LOMA') THEN 'Floor'
      WHEN lower(pt) LIKE '%house%' THEN 'House'
      ELSE 'Other' END AS pclass
  FROM (SELECT *, COALESCE(product_interest_c, new_product_interest_c) AS pt FROM contracts) c
), places AS (
  SELECT v.id AS place_id, v.country_c AS p_country, v.district_c AS p_district,
    CASE WHEN v.country_c = 'Rwanda' THEN v.district_c
         WHEN v.country_c = 'Uganda' THEN NULLIF(TRIM(v.branch_c), '')
         WHEN v.country_c = 'Kenya' THEN COALESCE(NULLIF(TRIM(v.branch_c), ''), NULLIF(TRIM(v.district_c), '')) END AS p_branch,
    CASE WHEN v.country_c = 'Rwanda' THEN s.territory_c END AS p_territory
  FROM locations v LEFT JOIN locations s ON v.sector_c = s.id
),
b AS (
  SELECT p.p_country AS country, CAST(date_trunc('month', c.date_associated_project_completed_c) AS DATE) AS month,
    COUNT(*) FILTER (WHERE c.pclass IN ('Floor', 'Plaster') AND c.phase_c = '1') AS jobs_built,
    SUM(COALESCE(c.total_square_meters_c, 0) * CASE WHEN c.pclass = 'Floor' THEN 1.0 WHEN c.pclass = 'Plaster' THEN 0.333 ELSE 0 END) AS scored_sqme,
    SUM(CASE WHEN c.pclass = 'Paint' THEN COALESCE(c.total_square_meters_c, 0) * 0.333 ELSE 0 END) AS paint_sqme,
    SUM(CASE WHEN c.pclass IN ('Repair', 'House', 'Other', 'Unknown') THEN COALESCE(c.total_square_meters_c, 0) * 0.333 ELSE 0 END) AS other_sqme
  FROM classed c LEFT JOIN record_types rt ON c.record_type_id = rt.id LEFT JOIN places p ON c.umudugudu_c = p.place_id
  WHERE c._fivetran_deleted = false AND c.date_associated_project_completed_c IS NOT NULL
    AND c.stage_name IS NOT NULL AND c.stage_name NOT IN ('Closed Lost', 'Houses meet criteria')
    AND (rt.name IS NULL OR rt.name <> 'Contractor') AND p.p_country IN ('Rwanda', 'Uganda', 'Kenya')
    AND date_trunc('month', c.date_associated_project_completed_c) BETWEEN DATE '2024-01-01' AND DATE '2026-10-01'
  GROUP BY ALL
),
t AS (
  SELECT country, month, SUM(v) AS sqme_target FROM (
    SELECT country, make_date(CAST(year AS INTEGER), CAST(i AS INTEGER), 1) AS month, v
    FROM (SELECT country, year, UNNEST(by_month) AS v, UNNEST(range(1, len(by_month) + 1)) AS i FROM budget_sheet WHERE metric = 'sqme'))
  WHERE v IS NOT NULL AND country IN ('Rwanda', 'Uganda', 'Kenya') AND month BETWEEN DATE '2024-01-01' AND DATE '2026-10-01'
  GROUP BY ALL
)
SELECT COALESCE(b.country, t.country) AS country, COALESCE(b.month, t.month) AS month, COALESCE(b.jobs_built, 0) AS jobs_built,
  COALESCE(b.scored_sqme, 0) AS scored_sqme, COALESCE(b.paint_sqme, 0) AS paint_sqme, COALESCE(b.other_sqme, 0) AS other_sqme,
  t.sqme_target, COALESCE(b.scored_sqme, 0) / NULLIF(t.sqme_target, 0) AS pct_of_target
FROM b FULL OUTER JOIN t ON b.country = t.country AND b.month = t.month
