-- Impossible or suspicious contract dates on 2026-10-15, one row per finding.
WITH c AS (SELECT * FROM contracts WHERE _fivetran_deleted = false),
early AS (
  SELECT id, LEAST(
    CASE WHEN dp_date_c < customer_signed_date_c THEN dp_date_c END,
    CASE WHEN date_50_of_total_payment_is_made_c < customer_signed_date_c THEN date_50_of_total_payment_is_made_c END,
    CASE WHEN seventyfive_payment_made_c < customer_signed_date_c THEN seventyfive_payment_made_c END,
    CASE WHEN date_100_of_total_payment_is_made_c < customer_signed_date_c THEN date_100_of_total_payment_is_made_c END,
    CASE WHEN last_payment_date_c < customer_signed_date_c THEN last_payment_date_c END) AS d
  FROM c
)
SELECT id AS contract_id, 'signed_future' AS finding, customer_signed_date_c AS finding_date FROM c WHERE customer_signed_date_c > DATE '2026-10-15'
UNION ALL SELECT id, 'paid_before_signing', d FROM early WHERE d IS NOT NULL
UNION ALL SELECT id, 'completed_future', date_associated_project_completed_c FROM c WHERE date_associated_project_completed_c > DATE '2026-10-15'
UNION ALL SELECT id, 'completed_before_signing', date_associated_project_completed_c FROM c WHERE date_associated_project_completed_c < customer_signed_date_c
UNION ALL SELECT id, 'completed_unsigned', date_associated_project_completed_c FROM c WHERE date_associated_project_completed_c IS NOT NULL AND customer_signed_date_c IS NULL
UNION ALL SELECT id, 'full_without_half', date_100_of_total_payment_is_made_c FROM c WHERE date_100_of_total_payment_is_made_c IS NOT NULL AND date_50_of_total_payment_is_made_c IS NULL
UNION ALL SELECT id, 'start_after_completion', actual_construction_start_date_c FROM c WHERE actual_construction_start_date_c > date_associated_project_completed_c
