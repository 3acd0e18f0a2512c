-- Signed contracts still to collect on 2026-10-15.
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
g AS (
  SELECT c.*, CASE WHEN pclass IN ('Plaster', 'Paint') AND (country_c = 'Rwanda' OR starts_with(COALESCE(lower(pt), ''), 'paint')) THEN 1.0
                   WHEN pclass IN ('Plaster', 'Paint') THEN 0.75 ELSE 0.5 END AS gate_share,
    COALESCE(total_cash_paid_c, 0) / total_payment_amount_c AS share_paid
  FROM classed c
  WHERE _fivetran_deleted = false AND customer_signed_date_c <= DATE '2026-10-15'
    AND stage_name IS NOT NULL AND stage_name NOT IN ('Closed Lost', 'Houses meet criteria')
    AND (type_c IS NULL OR type_c NOT IN ('Demonstration', 'Demonstrations Floor')) AND total_payment_amount_c > 0
)
SELECT g.id AS contract_id, p.p_country AS country, p.p_branch AS branch, p.p_territory AS territory,
  g.signed_by_employee_c AS cso_id, g.customer_signed_date_c AS signed_date, g.share_paid,
  GREATEST(g.total_payment_amount_c - COALESCE(g.total_cash_paid_c, 0), 0) AS amount_owed,
  CAST(date_diff('day', g.customer_signed_date_c, DATE '2026-10-15') AS BIGINT) AS days_waiting
FROM g LEFT JOIN places p ON g.umudugudu_c = p.place_id
WHERE g.share_paid < g.gate_share
  AND (CASE WHEN gate_share = 0.5 THEN date_50_of_total_payment_is_made_c WHEN gate_share = 0.75 THEN seventyfive_payment_made_c
            ELSE date_100_of_total_payment_is_made_c END) IS NULL
  AND actual_construction_start_date_c IS NULL AND insecticide_movement_date_c IS NULL AND anti_termite_movement_date_c IS NULL
  AND varnish_movement_date_c IS NULL AND plaster_paint_movement_date_c IS NULL AND date_associated_project_completed_c IS NULL
