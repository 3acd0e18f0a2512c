-- The flat contract table without deleted, lost or pre-2024 contracts.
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
)
SELECT c.id AS opportunity_id, c.umudugudu_c AS location_id, p.p_country AS location_country,
  p.p_district AS location_district, p.p_territory AS location_territory, p.p_branch AS branch,
  c.phase_c AS opportunity_phase, c.stage_name AS opportunity_stage,
  c.associated_project_status_c AS associated_project_status, c.pclass AS product_class,
  c.signed_by_employee_c AS cso_id, c.franchisee_mason_building_the_asset_c AS mason_id, s.name AS mason_name,
  COALESCE(c.total_square_meters_c, 0) * CASE WHEN c.pclass = 'Floor' THEN 1.0 ELSE 0.333 END AS adjusted_square_meters,
  c.total_payment_amount_c AS total_amount, c.build_on_time_c AS build_on_time,
  c.customer_signed_date_c AS customer_signed_date, c.date_50_of_total_payment_is_made_c AS date_50pct_paid,
  c.date_100_of_total_payment_is_made_c AS date_100pct_paid, c.date_associated_project_completed_c AS completed_date
FROM classed c
LEFT JOIN places p ON c.umudugudu_c = p.place_id
LEFT JOIN staff s ON c.franchisee_mason_building_the_asset_c = s.id
WHERE c._fivetran_deleted = false
  AND c.stage_name IS NOT NULL AND c.stage_name NOT IN ('Closed Lost', 'Houses meet criteria')
  AND (c.customer_signed_date_c IS NULL OR c.customer_signed_date_c >= DATE '2024-01-01')
