-- QA checks, passes, wasted visits and rework per country and branch.
WITH places AS (
  SELECT v.id AS place_id, v.country_c AS p_country, v.district_c AS p_district,
    CASE WHEN v.country_c = 'Rwanda' THEN v.district_c
         WHEN v.country_c = 'Uganda' THEN NULLIF(TRIM(v.branch_c), '')
         WHEN v.country_c = 'Kenya' THEN COALESCE(NULLIF(TRIM(v.branch_c), ''), NULLIF(TRIM(v.district_c), '')) END AS p_branch,
    CASE WHEN v.country_c = 'Rwanda' THEN s.territory_c END AS p_territory
  FROM locations v LEFT JOIN locations s ON v.sector_c = s.id
),
q AS (
  SELECT q.*, p.p_country AS country, regexp_replace(p.p_branch, '\s*Branch$', '') AS branch
  FROM qa_checks q LEFT JOIN contracts c ON c.id = q.opportunity_name_c LEFT JOIN places p ON p.place_id = c.umudugudu_c
  WHERE q._fivetran_deleted = false AND NOT COALESCE(q.is_deleted, false)
    AND (lower(q.type_c) LIKE '%quality%' OR lower(q.type_c) LIKE '%qa%' OR lower(q.type_c) LIKE '%auditor%')
    AND lower(q.type_c) NOT LIKE '%r&d%'
)
SELECT country, branch, COUNT(*) AS checks, COUNT(*) FILTER (WHERE decision_c = 'Pass') AS passes,
  COUNT(*) FILTER (WHERE decision_c = 'Not Ready for Evaluation') AS wasted_visits,
  COUNT(*) FILTER (WHERE decision_c IN ('Failed', 'Redo', 'Repair minor issues')) AS rework,
  COUNT(*) FILTER (WHERE decision_c = 'Pass') / COUNT(*) AS pass_rate,
  COUNT(*) FILTER (WHERE decision_c = 'Not Ready for Evaluation') / COUNT(*) AS wasted_rate,
  COUNT(*) FILTER (WHERE decision_c IN ('Failed', 'Redo', 'Repair minor issues')) / COUNT(*) AS rework_rate
FROM q GROUP BY ALL
