-- Distinct Rwandan masons per territory, district and country by month.
WITH lines AS (
  SELECT DISTINCT ON (id) id, mason_id, CAST(date_trunc('month', end_date) AS DATE) AS month,
    NULLIF(TRIM(territory), '') AS terr, NULLIF(TRIM(district), '') AS dist
  FROM timesheets
  WHERE country = 'Rwanda' AND mason_id IS NOT NULL AND end_date IS NOT NULL
    AND NOT COALESCE(fivetran_deleted, false) AND NOT COALESCE(is_deleted, false)
)
SELECT 'territory' AS level, terr AS name, month, COUNT(DISTINCT mason_id) AS masons, COUNT(DISTINCT id) AS lines
FROM lines WHERE terr IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'district', dist, month, COUNT(DISTINCT mason_id), COUNT(DISTINCT id) FROM lines WHERE dist IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'country', 'Rwanda', month, COUNT(DISTINCT mason_id), COUNT(DISTINCT id) FROM lines GROUP BY ALL
