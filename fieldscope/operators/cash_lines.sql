-- Valid cash instalments placed in their country and unit up to 2026-10-15.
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
SELECT i.id AS instalment_id, c.id AS contract_id, p.p_country AS country,
  CASE WHEN p.p_country = 'Rwanda' THEN p.p_territory ELSE p.p_branch END AS unit,
  i.date_paid_c AS date_paid, COALESCE(i.installment_amount_c, 0) AS amount
FROM instalments i
JOIN payment_plans pp ON i.payment_c = pp.id
JOIN classed c ON pp.opportunity_c = c.id
JOIN places p ON c.umudugudu_c = p.place_id
LEFT JOIN record_types rt ON c.record_type_id = rt.id
WHERE i._fivetran_deleted = false AND NOT COALESCE(i.is_deleted, false)
  AND (i.status_c IS NULL OR i.status_c <> 'Refunded')
  AND i.date_paid_c IS NOT NULL AND i.date_paid_c <= DATE '2026-10-15'
  AND pp._fivetran_deleted = false AND NOT COALESCE(pp.is_deleted, false)
  AND c._fivetran_deleted = false AND (rt.name IS NULL OR rt.name <> 'Contractor') AND c.pclass <> 'House'
  AND p.p_country IN ('Rwanda', 'Uganda', 'Kenya')
  AND (CASE WHEN p.p_country = 'Rwanda' THEN p.p_territory ELSE p.p_branch END) IS NOT NULL
