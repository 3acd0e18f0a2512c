-- Build track, demo and free flags, payment gate and amount owed per live contract.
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
),
f AS (
  SELECT *, COALESCE(lower(pt), '') AS txt,
    CASE WHEN pclass = 'Repair' THEN 'repair' WHEN pclass IN ('Plaster', 'Paint') THEN 'wall' ELSE 'floor' END AS track
  FROM classed WHERE _fivetran_deleted = false
),
g AS (
  SELECT *,
    COALESCE(type_c IN ('Demonstration', 'Demonstrations Floor'), false) AS is_demo,
    (customer_signed_date_c IS NOT NULL AND (txt LIKE '%donatediscount%' OR txt LIKE '%donate discount%'
      OR (COALESCE(total_payment_amount_c, 0) <= 0 AND txt <> ''))) AS is_free,
    CASE WHEN track = 'wall' AND (country_c = 'Rwanda' OR starts_with(txt, 'paint')) THEN 1.0
         WHEN track = 'wall' THEN 0.75 ELSE 0.5 END AS gate_share,
    COALESCE(total_cash_paid_c, 0) / NULLIF(total_payment_amount_c, 0) AS share_paid
  FROM f
)
SELECT id AS contract_id, track, is_demo, is_free, gate_share, share_paid,
  (is_demo OR is_free OR COALESCE(share_paid >= gate_share, false)) AS is_paid,
  CASE WHEN total_payment_amount_c IS NULL THEN NULL
       ELSE GREATEST(total_payment_amount_c - COALESCE(total_cash_paid_c, 0), 0) END AS amount_owed
FROM g
