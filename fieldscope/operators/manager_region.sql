-- Each manager's group, named by the region most of their territories carry.
WITH m AS (
  SELECT territory, manager, ROW_NUMBER() OVER (PARTITION BY territory ORDER BY month DESC, manager) AS rn
  FROM territory_targets WHERE manager IS NOT NULL
),
r AS (
  SELECT territory, region, ROW_NUMBER() OVER (PARTITION BY territory ORDER BY month DESC, region) AS rn
  FROM territory_targets WHERE region IS NOT NULL
)
SELECT m.manager, COUNT(*) FILTER (WHERE r.region = 'East Rwanda') AS east, COUNT(*) FILTER (WHERE r.region = 'South Rwanda') AS south,
  CASE WHEN COUNT(*) FILTER (WHERE r.region = 'East Rwanda') >= COUNT(*) FILTER (WHERE r.region = 'South Rwanda') THEN 'East and North' ELSE 'South and West' END AS group_name
FROM m LEFT JOIN r ON r.territory = m.territory AND r.rn = 1
WHERE m.rn = 1
GROUP BY m.manager
