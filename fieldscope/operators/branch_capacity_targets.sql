-- Ugandan and Kenyan branch capacity targets for 2026.
WITH long AS (
  SELECT country, branch, metric, make_date(CAST(year AS INTEGER), CAST(i AS INTEGER), 1) AS month, v
  FROM (SELECT country, branch, metric, year, UNNEST(by_month) AS v, UNNEST(range(1, len(by_month) + 1)) AS i
        FROM budget_sheet WHERE year = 2026 AND country IN ('Uganda', 'Kenya') AND branch IS NOT NULL)
  WHERE v IS NOT NULL
),
b AS (SELECT country, branch, month, MAX(v) AS build_target FROM long WHERE metric = 'builds' GROUP BY ALL),
s AS (SELECT country, branch, month, SUM(v) AS sqme_target FROM long WHERE metric = 'sqme' GROUP BY ALL)
SELECT b.country, b.branch, b.month, b.build_target, s.sqme_target, b.build_target / 4.0 AS min_productive_masons,
  4.0 AS min_build_productivity, CASE WHEN b.country = 'Uganda' THEN 9.0 ELSE 7.0 END AS min_csos
FROM b LEFT JOIN s USING (country, branch, month)
