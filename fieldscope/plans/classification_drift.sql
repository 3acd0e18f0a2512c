-- Contracts and area whose class changes when the new product field wins over the old one.
WITH a AS (
  SELECT country_c AS country, COALESCE(total_square_meters_c, 0) AS area,
    COALESCE(product_interest_c, new_product_interest_c) AS pt, COALESCE(new_product_interest_c, product_interest_c) AS pt_b
  FROM contracts WHERE _fivetran_deleted = false
),
c AS (
  SELECT country, area, CASE
      WHEN pt IS NULL THEN 'Unknown'
      WHEN lower(pt) LIKE '%repair%' OR pt IN ('Rescreed', 'Masking', 'Recompacting', 'Premium Redo') THEN 'Repair'
      WHEN lower(pt) LIKE '%paint%' THEN 'Paint'
      WHEN lower(pt) LIKE '%plaster%' THEN 'Plaster'
      WHEN lower(pt) LIKE '%floor%' OR pt IN ('Ubudehe 1 Subsidy', 'Ishema', 'Cluster', 'Damarara', 'Franchise', 'Free LOMA Full', 'Free LOMA Partial', 'Kwigira', 'Loan contract', 'LOMA Full Service', 'LOMA Partial Service', 'Pro Bono', 'Subcontract - Free LOMA Full', 'Subcontract - Free LOMA Partial', 'Subcontract - LOMA Full', 'Subcontract - LOMA Partial', 'Subcontract Institutional - Full LOMA', 'Subcontract Institutional - Partial LOMA') THEN 'Floor'
      WHEN lower(pt) LIKE '%house%' THEN 'House'
      ELSE 'Other' END AS class_a,
    CASE
      WHEN pt_b IS NULL THEN 'Unknown'
      WHEN lower(pt_b) LIKE '%repair%' OR pt_b IN ('Rescreed', 'Masking', 'Recompacting', 'Premium Redo') THEN 'Repair'
      WHEN lower(pt_b) LIKE '%paint%' THEN 'Paint'
      WHEN lower(pt_b) LIKE '%plaster%' THEN 'Plaster'
      WHEN lower(pt_b) LIKE '%floor%' OR pt_b IN ('Ubudehe 1 Subsidy', 'Ishema', 'Cluster', 'Damarara', 'Franchise', 'Free LOMA Full', 'Free LOMA Partial', 'Kwigira', 'Loan contract', 'LOMA Full Service', 'LOMA Partial Service', 'Pro Bono', 'Subcontract - Free LOMA Full', 'Subcontract - Free LOMA Partial', 'Subcontract - LOMA Full', 'Subcontract - LOMA Partial', 'Subcontract Institutional - Full LOMA', 'Subcontract Institutional - Partial LOMA') THEN 'Floor'
      WHEN lower(pt_b) LIKE '%house%' THEN 'House'
      ELSE 'Other' END AS class_b
  FROM a
)
SELECT country, class_a, class_b, COUNT(*) AS contracts, SUM(area) AS area FROM c WHERE class_a <> class_b GROUP BY ALL
