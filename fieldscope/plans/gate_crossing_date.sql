-- Date each signed contract became paid enough to build, and its source.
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
g AS (
  SELECT *, CASE WHEN pclass IN ('Plaster', 'Paint') AND (country_c = 'Rwanda' OR starts_with(COALESCE(lower(pt), ''), 'paint')) THEN 1.0
                 WHEN pclass IN ('Plaster', 'Paint') THEN 0.75 ELSE 0.5 END AS gate_share
  FROM classed WHERE _fivetran_deleted = false AND customer_signed_date_c IS NOT NULL
),
m AS (
  SELECT *, CASE WHEN gate_share = 0.5 THEN date_50_of_total_payment_is_made_c WHEN gate_share = 0.75 THEN seventyfive_payment_made_c
                 ELSE date_100_of_total_payment_is_made_c END AS milestone
  FROM g
),
pay AS (
  SELECT pp.opportunity_c AS contract_id, i.date_paid_c AS day, SUM(i.installment_amount_c) AS paid
  FROM instalments i JOIN payment_plans pp ON i.payment_c = pp.id
  WHERE i._fivetran_deleted = false AND NOT COALESCE(i.is_deleted, false) AND pp._fivetran_deleted = false AND NOT COALESCE(pp.is_deleted, false)
    AND (i.status_c IS NULL OR i.status_c <> 'Refunded') AND i.date_paid_c IS NOT NULL AND i.installment_amount_c IS NOT NULL
  GROUP BY ALL
),
crossed AS (
  SELECT m.id, MIN(p.day) AS crossed
  FROM m JOIN pay p ON p.contract_id = m.id
  WHERE m.total_payment_amount_c > 0
    AND (SELECT SUM(q.paid) FROM pay q WHERE q.contract_id = m.id AND q.day <= p.day) >= m.gate_share * m.total_payment_amount_c
  GROUP BY m.id
)
SELECT m.id AS contract_id, m.gate_share,
  COALESCE(m.milestone, c.crossed, CASE WHEN m.last_payment_date_c IS NOT NULL AND m.total_cash_paid_c >= m.gate_share * m.total_payment_amount_c THEN m.last_payment_date_c END) AS gate_date,
  CASE WHEN m.milestone IS NOT NULL THEN 'milestone' WHEN c.crossed IS NOT NULL THEN 'instalments'
       WHEN m.last_payment_date_c IS NOT NULL AND m.total_cash_paid_c >= m.gate_share * m.total_payment_amount_c THEN 'last_payment' END AS gate_source
FROM m LEFT JOIN crossed c ON c.id = m.id
