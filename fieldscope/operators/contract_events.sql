-- Sold, collected and built facts per contract up to 2026-10-15.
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
  SELECT c.*, p.*,
    CASE WHEN c.pclass = 'Floor' THEN COALESCE(c.date_50_of_total_payment_is_made_c, c.date_100_of_total_payment_is_made_c)
         ELSE c.date_100_of_total_payment_is_made_c END AS gate
  FROM classed c
  LEFT JOIN record_types rt ON c.record_type_id = rt.id
  LEFT JOIN places p ON c.umudugudu_c = p.place_id
  WHERE c._fivetran_deleted = false
    AND c.stage_name IS NOT NULL AND c.stage_name NOT IN ('Closed Lost', 'Houses meet criteria')
    AND (c.customer_signed_date_c IS NULL OR c.customer_signed_date_c >= DATE '2024-01-01')
    AND (rt.name IS NULL OR rt.name <> 'Contractor')
),
ev AS (
  SELECT id, 'sold' AS kind, customer_signed_date_c AS d, signed_by_employee_c AS person FROM pop
  UNION ALL
  SELECT id, 'collected', CASE WHEN gate < customer_signed_date_c THEN NULL ELSE gate END, signed_by_employee_c FROM pop
  UNION ALL
  SELECT id, 'built', date_associated_project_completed_c, franchisee_mason_building_the_asset_c FROM pop
)
SELECT ev.id AS contract_id, kind, d AS event_date, person AS person_id, p_country AS country,
  CASE WHEN p_country = 'Rwanda' THEN p_territory ELSE p_branch END AS unit,
  pclass AS product_class, phase_c AS phase,
  COALESCE(total_square_meters_c, 0) * CASE WHEN pclass = 'Floor' THEN 1.0 WHEN pclass = 'Plaster' THEN 0.333 ELSE 0 END AS scored_sqme
FROM ev JOIN pop ON ev.id = pop.id
WHERE d IS NOT NULL AND d <= DATE '2026-10-15'
