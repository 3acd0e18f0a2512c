-- Branch by month actuals against budget, budgeted branches only, up to October 2026.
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
act AS (
  SELECT country, branch, month_start AS month,
    COALESCE(SUM(amount_local) FILTER (WHERE pl_group = 'Income'), 0) AS revenue,
    COALESCE(SUM(amount_local) FILTER (WHERE pl_group = 'Cost of Goods Sold'), 0) AS cogs,
    COALESCE(SUM(amount_local) FILTER (WHERE pl_group = 'District Overheads'), 0) AS district_expense,
    COALESCE(SUM(amount_local) FILTER (WHERE pl_group = 'Other Income'), 0) AS other_income
  FROM pl_lines WHERE branch IS NOT NULL GROUP BY ALL
),
budget AS (
  SELECT country, branch, metric, make_date(CAST(year AS INTEGER), CAST(i AS INTEGER), 1) AS month, v
  FROM (SELECT country, branch, metric, year, UNNEST(by_month) AS v, UNNEST(range(1, len(by_month) + 1)) AS i FROM budget_sheet)
  WHERE v IS NOT NULL
),
tgt AS (
  SELECT country, branch, month,
    COALESCE(SUM(v) FILTER (WHERE metric = 'revenue'), 0) AS revenue_target,
    COALESCE(SUM(v) FILTER (WHERE metric = 'cogs'), 0) AS cogs_target,
    COALESCE(SUM(v) FILTER (WHERE metric = 'district_expense'), 0) AS district_expense_target,
    COALESCE(SUM(v) FILTER (WHERE metric = 'sqme'), 0) AS sqme_target
  FROM budget WHERE branch IS NOT NULL GROUP BY ALL
),
rate AS (SELECT country, month, MAX(v) AS rate_per_usd FROM budget WHERE metric = 'rate_per_usd' GROUP BY ALL),
ccogs AS (SELECT country, month_start AS month, SUM(amount_local) FILTER (WHERE pl_group = 'Cost of Goods Sold') AS c FROM pl_lines GROUP BY ALL),
built AS (
  SELECT p.p_country AS country, p.p_branch AS branch, CAST(date_trunc('month', c.date_associated_project_completed_c) AS DATE) AS month,
    SUM(COALESCE(c.total_square_meters_c, 0) * CASE WHEN c.pclass = 'Floor' THEN 1.0 ELSE 0.333 END) AS sqme_built
  FROM classed c LEFT JOIN record_types rt ON c.record_type_id = rt.id LEFT JOIN places p ON c.umudugudu_c = p.place_id
  WHERE c._fivetran_deleted = false AND c.date_associated_project_completed_c IS NOT NULL
    AND c.stage_name IS NOT NULL AND c.stage_name NOT IN ('Closed Lost', 'Houses meet criteria')
    AND (rt.name IS NULL OR rt.name <> 'Contractor') AND p.p_country IN ('Rwanda', 'Uganda', 'Kenya') AND c.pclass IN ('Floor', 'Plaster')
  GROUP BY ALL
),
k AS (
  SELECT COALESCE(a.country, t.country) AS country, COALESCE(a.branch, t.branch) AS branch, COALESCE(a.month, t.month) AS month,
    COALESCE(a.revenue, 0) AS revenue, COALESCE(a.cogs, 0) AS cogs, COALESCE(a.district_expense, 0) AS district_expense,
    COALESCE(a.other_income, 0) AS other_income, t.revenue_target, t.cogs_target, t.district_expense_target, t.sqme_target
  FROM act a FULL OUTER JOIN tgt t ON a.country = t.country AND a.branch = t.branch AND a.month = t.month
)
SELECT k.country, k.branch, k.month, CAST(year(k.month) AS BIGINT) AS year, revenue, cogs, district_expense, other_income,
  revenue_target, cogs_target, district_expense_target, sqme_target, b.sqme_built,
  CAST(CASE WHEN COALESCE(cc.c, 0) <> 0 THEN 1 ELSE 0 END AS BIGINT) AS books_closed,
  revenue - cogs - district_expense AS burn, revenue_target - cogs_target - district_expense_target AS burn_target,
  (revenue - cogs - district_expense) / NULLIF(b.sqme_built, 0) AS cost_to_serve,
  (revenue_target - cogs_target - district_expense_target) / NULLIF(sqme_target, 0) AS cost_to_serve_target,
  (revenue - cogs - district_expense) / NULLIF(r.rate_per_usd, 0) AS burn_usd,
  (revenue_target - cogs_target - district_expense_target) / NULLIF(r.rate_per_usd, 0) AS burn_target_usd, r.rate_per_usd
FROM k LEFT JOIN built b USING (country, branch, month) LEFT JOIN ccogs cc USING (country, month) LEFT JOIN rate r USING (country, month)
WHERE k.month <= DATE '2026-10-01' AND k.branch IN (SELECT branch FROM budget_sheet WHERE branch IS NOT NULL)
