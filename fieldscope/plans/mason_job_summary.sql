-- Per mason and month (January 2024 to October 2026): builds, SQM-E, value, on-time and late, jobs in hand.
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
pop AS (
  SELECT c.id, c.franchisee_mason_building_the_asset_c AS mason_id, c.phase_c, c.build_on_time_c, c.total_payment_amount_c,
    COALESCE(c.total_square_meters_c, 0) * CASE WHEN c.pclass = 'Floor' THEN 1.0 WHEN c.pclass = 'Plaster' THEN 0.333 ELSE 0 END AS sqme,
    c.date_associated_project_completed_c AS done,
    COALESCE(CASE WHEN g < c.customer_signed_date_c THEN NULL ELSE g END, c.customer_signed_date_c) AS buildable
  FROM (SELECT *, CASE WHEN pclass = 'Floor' THEN COALESCE(date_50_of_total_payment_is_made_c, date_100_of_total_payment_is_made_c)
                       ELSE date_100_of_total_payment_is_made_c END AS g FROM classed) c
  LEFT JOIN record_types rt ON c.record_type_id = rt.id
  WHERE c._fivetran_deleted = false AND c.stage_name IS NOT NULL AND c.stage_name NOT IN ('Closed Lost', 'Houses meet criteria')
    AND (c.customer_signed_date_c IS NULL OR c.customer_signed_date_c >= DATE '2024-01-01')
    AND (rt.name IS NULL OR rt.name <> 'Contractor') AND c.franchisee_mason_building_the_asset_c IS NOT NULL AND c.phase_c = '1'
),
months AS (SELECT CAST(m AS DATE) AS month FROM range(DATE '2024-01-01', DATE '2026-10-02', INTERVAL 1 MONTH) r(m)),
built AS (
  SELECT mason_id, CAST(date_trunc('month', done) AS DATE) AS month, COUNT(*) AS builds, SUM(sqme) AS sqme_built,
    SUM(COALESCE(total_payment_amount_c, 0)) AS value_built, COUNT(*) FILTER (WHERE build_on_time_c = 1) AS on_time,
    COUNT(*) FILTER (WHERE build_on_time_c = 0) AS late
  FROM pop WHERE done IS NOT NULL AND date_trunc('month', done) BETWEEN DATE '2024-01-01' AND DATE '2026-10-01'
  GROUP BY ALL
),
hand AS (
  SELECT p.mason_id, m.month, COUNT(*) AS in_hand
  FROM months m JOIN pop p
    ON p.buildable <= LEAST(CAST(last_day(m.month) AS DATE), DATE '2026-10-15')
   AND p.buildable > LEAST(CAST(last_day(m.month) AS DATE), DATE '2026-10-15') - INTERVAL 90 DAY
   AND (p.done IS NULL OR p.done > LEAST(CAST(last_day(m.month) AS DATE), DATE '2026-10-15'))
  GROUP BY ALL
)
SELECT COALESCE(b.mason_id, h.mason_id) AS mason_id, COALESCE(b.month, h.month) AS month, COALESCE(b.builds, 0) AS builds,
  COALESCE(b.sqme_built, 0) AS sqme_built, COALESCE(b.value_built, 0) AS value_built, COALESCE(b.on_time, 0) AS on_time,
  COALESCE(b.late, 0) AS late, COALESCE(h.in_hand, 0) AS in_hand
FROM built b FULL OUTER JOIN hand h ON b.mason_id = h.mason_id AND b.month = h.month
