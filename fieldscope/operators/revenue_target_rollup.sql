-- Revenue targets at branch and country level by month.
WITH long AS (
  SELECT country, branch, make_date(CAST(year AS INTEGER), CAST(i AS INTEGER), 1) AS month, v
  FROM (SELECT country, branch, year, UNNEST(by_month) AS v, UNNEST(range(1, len(by_month) + 1)) AS i
        FROM budget_sheet WHERE metric = 'revenue')
  WHERE v IS NOT NULL
)
SELECT country, 'branch' AS level, branch AS name, month, SUM(v) AS revenue_target FROM long WHERE branch IS NOT NULL GROUP BY ALL
UNION ALL
SELECT country, 'country' AS level, country AS name, month, SUM(v) AS revenue_target FROM long GROUP BY ALL
