-- Positive sales commissions booked on their payment milestone dates, 2026-01-01 to 2026-10-15.
WITH c AS (
  SELECT c.* FROM contracts c JOIN locations v ON c.umudugudu_c = v.id
  WHERE c._fivetran_deleted = false AND c.stage_name IS NOT NULL AND c.stage_name NOT IN ('Closed Lost', 'Houses meet criteria')
    AND (c.customer_signed_date_c IS NULL OR c.customer_signed_date_c >= DATE '2024-01-01')
    AND c.signed_by_employee_c IS NOT NULL AND v.country_c IN ('Rwanda', 'Uganda', 'Kenya')
)
SELECT id AS contract_id, '50' AS milestone, signed_by_employee_c AS cso_id, date_50_of_total_payment_is_made_c AS event_date,
  x_50_cso_commission_rw_c AS commission
FROM c WHERE x_50_cso_commission_rw_c > 0 AND date_50_of_total_payment_is_made_c BETWEEN DATE '2026-01-01' AND DATE '2026-10-15'
UNION ALL
SELECT id, '100', signed_by_employee_c, date_100_of_total_payment_is_made_c, x_100_cso_commission_rw_c
FROM c WHERE x_100_cso_commission_rw_c > 0 AND date_100_of_total_payment_is_made_c BETWEEN DATE '2026-01-01' AND DATE '2026-10-15'
