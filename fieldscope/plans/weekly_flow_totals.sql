-- Jobs and SQM-E sold, collected and built, value built and cash, per unit and business week, up to 2026-10-15.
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
  SELECT c.*, p.p_country AS country, CASE WHEN p.p_country = 'Rwanda' THEN p.p_territory ELSE p.p_branch END AS unit,
    COALESCE(c.total_square_meters_c, 0) * CASE WHEN c.pclass = 'Floor' THEN 1.0 WHEN c.pclass = 'Plaster' THEN 0.333 ELSE 0 END AS sqme,
    CASE WHEN (CASE WHEN c.pclass = 'Floor' THEN COALESCE(c.date_50_of_total_payment_is_made_c, c.date_100_of_total_payment_is_made_c)
                    ELSE c.date_100_of_total_payment_is_made_c END) < c.customer_signed_date_c THEN NULL
         ELSE (CASE WHEN c.pclass = 'Floor' THEN COALESCE(c.date_50_of_total_payment_is_made_c, c.date_100_of_total_payment_is_made_c)
                    ELSE c.date_100_of_total_payment_is_made_c END) END AS collected
  FROM classed c LEFT JOIN record_types rt ON c.record_type_id = rt.id LEFT JOIN places p ON c.umudugudu_c = p.place_id
  WHERE c._fivetran_deleted = false AND c.stage_name IS NOT NULL AND c.stage_name NOT IN ('Closed Lost', 'Houses meet criteria')
    AND (c.customer_signed_date_c IS NULL OR c.customer_signed_date_c >= DATE '2024-01-01') AND (rt.name IS NULL OR rt.name <> 'Contractor')
),
ev AS (
  SELECT country, unit, 'sold' AS kind, customer_signed_date_c AS d, phase_c, sqme, 0.0 AS value, 0.0 AS cash FROM pop
  UNION ALL SELECT country, unit, 'collected', collected, phase_c, sqme, 0.0, 0.0 FROM pop
  UNION ALL SELECT country, unit, 'built', date_associated_project_completed_c, phase_c, sqme, COALESCE(total_payment_amount_c, 0), 0.0 FROM pop
  UNION ALL
  SELECT p.p_country, CASE WHEN p.p_country = 'Rwanda' THEN p.p_territory ELSE p.p_branch END, 'cash', i.date_paid_c, NULL, 0.0, 0.0,
    COALESCE(i.installment_amount_c, 0)
  FROM instalments i JOIN payment_plans pp ON i.payment_c = pp.id JOIN classed c ON pp.opportunity_c = c.id
  JOIN places p ON c.umudugudu_c = p.place_id LEFT JOIN record_types rt ON c.record_type_id = rt.id
  WHERE i._fivetran_deleted = false AND NOT COALESCE(i.is_deleted, false) AND (i.status_c IS NULL OR i.status_c <> 'Refunded')
    AND pp._fivetran_deleted = false AND NOT COALESCE(pp.is_deleted, false) AND c._fivetran_deleted = false
    AND (rt.name IS NULL OR rt.name <> 'Contractor') AND c.pclass <> 'House' AND p.p_country IN ('Rwanda', 'Uganda', 'Kenya')
    AND (CASE WHEN p.p_country = 'Rwanda' THEN p.p_territory ELSE p.p_branch END) IS NOT NULL
)
SELECT country, unit, CAST(date_trunc('month', d) AS DATE) AS month, CAST(LEAST(CEIL(day(d) / 7.0), 4) AS BIGINT) AS week_no,
  COUNT(*) FILTER (WHERE kind = 'sold' AND phase_c = '1') AS jobs_sold,
  COUNT(*) FILTER (WHERE kind = 'collected' AND phase_c = '1') AS jobs_collected,
  COUNT(*) FILTER (WHERE kind = 'built' AND phase_c = '1') AS jobs_built,
  COALESCE(SUM(sqme) FILTER (WHERE kind = 'sold'), 0) AS sqme_sold,
  COALESCE(SUM(sqme) FILTER (WHERE kind = 'collected'), 0) AS sqme_collected,
  COALESCE(SUM(sqme) FILTER (WHERE kind = 'built'), 0) AS sqme_built,
  COALESCE(SUM(value) FILTER (WHERE kind = 'built'), 0) AS value_built,
  COALESCE(SUM(cash) FILTER (WHERE kind = 'cash'), 0) AS cash
FROM ev WHERE d IS NOT NULL AND d <= DATE '2026-10-15'
GROUP BY ALL
