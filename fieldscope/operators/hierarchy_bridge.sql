-- Every managed unit mapped to each level above it, with unit counts.
WITH latest AS (
  SELECT territory, COALESCE(district, 'Unknown') AS district, COALESCE(manager, 'Unassigned') AS manager,
    ROW_NUMBER() OVER (PARTITION BY territory ORDER BY month DESC, COALESCE(district, 'Unknown'), COALESCE(manager, 'Unassigned')) AS rn
  FROM territory_targets
),
rows AS (
  SELECT DISTINCT * FROM (
    SELECT 'Rwanda' AS country, 'territory' AS level, territory AS name, territory AS unit, district AS parent FROM latest WHERE rn = 1
    UNION ALL SELECT 'Rwanda', 'district', district, territory, 'Rwanda' FROM latest WHERE rn = 1
    UNION ALL SELECT 'Rwanda', 'manager', manager, territory, 'Rwanda' FROM latest WHERE rn = 1
    UNION ALL SELECT 'Rwanda', 'country', 'Rwanda', territory, NULL FROM latest WHERE rn = 1
    UNION ALL SELECT DISTINCT country, 'branch', regexp_replace(branch, '\s*Branch$', ''), regexp_replace(branch, '\s*Branch$', ''), country FROM branch_targets
    UNION ALL SELECT DISTINCT country, 'country', country, regexp_replace(branch, '\s*Branch$', ''), NULL FROM branch_targets
  )
)
SELECT country, level, name, unit, parent, COUNT(DISTINCT unit) OVER (PARTITION BY country, level, name) AS units FROM rows
