-- Daily branch target rows collapsed to one target per branch and month.
SELECT country, regexp_replace(branch, '\s*Branch$', '') AS branch, CAST(date_trunc('month', target_date) AS DATE) AS month,
  MAX(monthly_builds_target) AS build_target, MAX(monthly_sqme_target) AS sqme_target, COUNT(*) AS days
FROM branch_targets
GROUP BY ALL
