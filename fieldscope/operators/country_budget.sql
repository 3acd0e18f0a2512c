-- Yearly budget rows expanded to a long country x month x metric table for 2026.
SELECT country, make_date(CAST(year AS INTEGER), CAST(i AS INTEGER), 1) AS month, metric, SUM(v) AS target_value
FROM (
  SELECT country, metric, year, UNNEST(by_month) AS v, UNNEST(range(1, len(by_month) + 1)) AS i
  FROM budget_sheet WHERE year = 2026
)
WHERE v IS NOT NULL
GROUP BY ALL
