-- Days from consent to the first current-population lease, per consent month.
WITH first AS (
  SELECT l.contract_id, min(CAST(l.create_date AS DATE)) AS first_day
  FROM lr_contract_leasing l JOIN lr_contract c ON l.contract_id = c.id
  WHERE c.bike_services_version = '2.0' AND l.state IN ('active', 'ending') AND l.elv_change_type_id IS NULL
    AND l.create_date > CAST(COALESCE(c.bike_service_consent_date, DATE '2025-06-25') AS TIMESTAMP)
  GROUP BY 1
),
consented AS (
  SELECT c.id, c.bike_service_consent_date AS consent_date, f.first_day,
         date_diff('day', c.bike_service_consent_date, f.first_day) AS days
  FROM lr_contract c LEFT JOIN first f ON f.contract_id = c.id
  WHERE c.bike_services_version = '2.0' AND c.bike_service_consent_date IS NOT NULL
)
SELECT CAST(date_trunc('month', consent_date) AS DATE) AS month, count(*) AS contracts,
       count(first_day) AS contracts_with_lease, avg(days) AS avg_days_to_first_lease,
       count(*) FILTER (WHERE days <= 30) AS within_30_days,
       count(*) FILTER (WHERE days <= 90) AS within_90_days
FROM consented GROUP BY 1
