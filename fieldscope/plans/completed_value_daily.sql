-- Contracts, phase-1 jobs and value completed per day, place, people and product class.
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
  SELECT c.*, p.*
  FROM classed c
  LEFT JOIN record_types rt ON c.record_type_id = rt.id
  LEFT JOIN places p ON c.umudugudu_c = p.place_id
  WHERE c._fivetran_deleted = false
    AND c.date_associated_project_completed_c IS NOT NULL
    AND c.stage_name IS NOT NULL AND c.stage_name NOT IN ('Closed Lost', 'Houses meet criteria')
    AND (rt.name IS NULL OR rt.name <> 'Contractor')
    AND p.p_country IN ('Rwanda', 'Uganda', 'Kenya')
)
SELECT p_country AS country, p_branch AS branch, p_territory AS territory,
  signed_by_employee_c AS cso_id, cs.name AS cso_name,
  franchisee_mason_building_the_asset_c AS mason_id, ms.name AS mason_name,
  pclass AS product, date_associated_project_completed_c AS completed_date,
  COUNT(*) AS contracts,
  COUNT(*) FILTER (WHERE phase_c = '1') AS jobs,
  SUM(COALESCE(total_payment_amount_c, 0)) AS completed_value
FROM pop
LEFT JOIN staff cs ON pop.signed_by_employee_c = cs.id
LEFT JOIN staff ms ON pop.franchisee_mason_building_the_asset_c = ms.id
GROUP BY ALL
