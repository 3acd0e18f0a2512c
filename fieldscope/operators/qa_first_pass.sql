-- Whether every first QA-officer check of the early stages passed, per job.
WITH chk AS (
  SELECT q.*, CASE WHEN starts_with(rt.name, 'Compaction') THEN 'Compaction'
                   WHEN starts_with(rt.name, 'Screed') THEN 'Screed'
                   WHEN starts_with(rt.name, 'Prior Paint') THEN 'Prior Paint' END AS stage
  FROM qa_checks q JOIN record_types rt ON q.record_type_id = rt.id
  WHERE q._fivetran_deleted = false AND NOT COALESCE(q.is_deleted, false)
    AND q.date_c IS NOT NULL AND q.opportunity_name_c IS NOT NULL
    AND (lower(q.type_c) LIKE '%quality%' OR lower(q.type_c) LIKE '%qa%' OR lower(q.type_c) LIKE '%auditor%')
    AND lower(q.type_c) NOT LIKE '%r&d%'
),
firsts AS (
  SELECT c.* FROM chk c
  WHERE stage IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM chk e WHERE e.opportunity_name_c = c.opportunity_name_c AND e.stage = c.stage
      AND (e.date_c < c.date_c OR (e.date_c = c.date_c AND e.created_date < c.created_date)))
)
SELECT opportunity_name_c AS contract_id, MIN(date_c) AS first_check_date, COUNT(DISTINCT stage) AS stages,
  bool_and(COALESCE(decision_c = 'Pass', false)) AS passed
FROM firsts GROUP BY 1
