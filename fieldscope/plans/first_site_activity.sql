-- First valid timesheet and first plaster evaluation per contract, between signing and 2026-10-15.
WITH signed AS (SELECT id, customer_signed_date_c AS sd FROM contracts WHERE _fivetran_deleted = false),
ts AS (
  SELECT t.opportunity_id AS contract_id, MIN(t.start_date) AS first_timesheet
  FROM timesheets t LEFT JOIN signed s ON s.id = t.opportunity_id
  WHERE NOT COALESCE(t.fivetran_deleted, false) AND NOT COALESCE(t.is_deleted, false) AND t.opportunity_id IS NOT NULL
    AND t.start_date <= DATE '2026-10-15' AND (s.sd IS NULL OR t.start_date >= s.sd)
  GROUP BY 1
),
qa AS (
  SELECT q.opportunity_name_c AS contract_id, MIN(q.date_c) AS first_plaster_eval
  FROM qa_checks q JOIN record_types rt ON rt.id = q.record_type_id LEFT JOIN signed s ON s.id = q.opportunity_name_c
  WHERE rt.name IN ('Prior Paint Evaluation', 'Mud plaster evaluation', 'Final plaster evaluation')
    AND NOT COALESCE(q._fivetran_deleted, false) AND NOT COALESCE(q.is_deleted, false) AND q.opportunity_name_c IS NOT NULL
    AND q.date_c <= DATE '2026-10-15' AND (s.sd IS NULL OR q.date_c >= s.sd)
  GROUP BY 1
)
SELECT COALESCE(ts.contract_id, qa.contract_id) AS contract_id, first_timesheet, first_plaster_eval,
  LEAST(first_timesheet, first_plaster_eval) AS first_activity
FROM ts FULL OUTER JOIN qa ON ts.contract_id = qa.contract_id
