-- Country by month profit and loss, burn layers and cost to serve, up to October 2026.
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
pl AS (
  SELECT country, month_start AS month,
    COALESCE(SUM(amount_local) FILTER (WHERE pl_group = 'Income'), 0) AS revenue,
    COALESCE(SUM(amount_local) FILTER (WHERE pl_group = 'Cost of Goods Sold'), 0) AS cogs,
    COALESCE(SUM(amount_local) FILTER (WHERE pl_group = 'District Overheads'), 0) AS district_expense,
    COALESCE(SUM(amount_local) FILTER (WHERE pl_group = 'Country Overheads'), 0) AS country_expense,
    COALESCE(SUM(amount_local) FILTER (WHERE pl_group = 'Global Overheads'), 0) AS global_expense,
    COALESCE(SUM(amount_local) FILTER (WHERE pl_group = 'Other Income'), 0) AS other_income
  FROM pl_lines WHERE month_start <= DATE '2026-10-01' GROUP BY ALL
),
built AS (
  SELECT p.p_country AS country, CAST(date_trunc('month', c.date_associated_project_completed_c) AS DATE) AS month,
    SUM(COALESCE(c.total_square_meters_c, 0) * CASE WHEN c.pclass = 'Floor' THEN 1.0 ELSE 0.333 END) AS sqme_built
  FROM classed c
  LEFT JOIN record_types rt ON c.record_type_id = rt.id
  LEFT JOIN places p ON c.umudugudu_c = p.place_id
  WHERE c._fivetran_deleted = false AND c.date_associated_project_completed_c IS NOT NULL
    AND c.stage_name IS NOT NULL AND c.stage_name NOT IN ('Closed Lost', 'Houses meet criteria')
    AND (rt.name IS NULL OR rt.name <> 'Contractor') AND p.p_country IN ('Rwanda', 'Uganda', 'Kenya')
    AND c.pclass IN ('Floor', 'Plaster')
  GROUP BY ALL
),
budget AS (
  SELECT country, metric, make_date(CAST(year AS INTEGER), CAST(i AS INTEGER), 1) AS month, v
  FROM (SELECT country, metric, year, UNNEST(by_month) AS v, UNNEST(range(1, len(by_month) + 1)) AS i FROM budget_sheet)
  WHERE v IS NOT NULL
),
tg AS (
  SELECT country, month, SUM(v) FILTER (WHERE metric = 'sqme') AS sqme_target, MAX(v) FILTER (WHERE metric = 'rate_per_usd') AS rate_per_usd
  FROM budget GROUP BY ALL
),
j AS (
  SELECT pl.*, b.sqme_built, tg.sqme_target, tg.rate_per_usd,
    revenue - cogs - district_expense AS burn_branch,
    revenue - cogs - district_expense - country_expense AS burn_country,
    revenue - cogs - district_expense - country_expense - global_expense AS burn_company
  FROM pl LEFT JOIN built b USING (country, month) LEFT JOIN tg USING (country, month)
)
SELECT country, month, CAST(year(month) AS BIGINT) AS year, CAST(CASE WHEN cogs = 0 THEN 0 ELSE 1 END AS BIGINT) AS books_closed,
  revenue, cogs, district_expense, country_expense, global_expense, other_income, sqme_built, sqme_target, rate_per_usd,
  burn_branch, burn_country, burn_company,
  burn_country / NULLIF(rate_per_usd, 0) AS burn_country_usd, burn_company / NULLIF(rate_per_usd, 0) AS burn_company_usd,
  burn_branch / NULLIF(sqme_built, 0) AS cts_branch, burn_country / NULLIF(sqme_built, 0) AS cts_country,
  burn_company / NULLIF(sqme_built, 0) AS cts_company,
  burn_country / NULLIF(sqme_built, 0) / NULLIF(rate_per_usd, 0) AS cts_country_usd,
  burn_company / NULLIF(sqme_built, 0) / NULLIF(rate_per_usd, 0) AS cts_company_usd
FROM j
