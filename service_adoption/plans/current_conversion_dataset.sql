-- Current-offer dataset: parts chained by full outer joins on the first known month.
WITH v2 AS (
  SELECT l.*, c.is_bike_service_mandatory AS mandatory, b.name AS package_name
  FROM lr_contract_leasing l
  JOIN lr_contract c ON l.contract_id = c.id
  LEFT JOIN bike_service_configuration b ON b.id = l.service_configuration_id
  WHERE c.bike_services_version = '2.0'
    AND l.state IN ('active', 'ending')
    AND l.elv_change_type_id IS NULL
    AND l.create_date > CAST(COALESCE(c.bike_service_consent_date, DATE '2025-06-25') AS TIMESTAMP)
),
a AS (
  SELECT CAST(date_trunc('month', lrv_sign_date) AS DATE) AS month, count(*) AS new_contracts,
         CAST(sum(authorised_employee_count) AS BIGINT) AS new_employees
  FROM lr_contract
  WHERE bike_services_version = '2.0' AND state_id IN (5, 7, 8, 12, 13, 14, 16)
    AND lrv_sign_date >= DATE '2025-06-25'
  GROUP BY 1
),
b AS (
  SELECT CAST(date_trunc('month', bike_service_consent_date) AS DATE) AS month,
         CAST(sum(authorised_employee_count) AS BIGINT) AS eligible_employees
  FROM lr_contract
  WHERE bike_services_version = '2.0' AND state_id IN (5, 7, 8, 12, 13, 14, 16)
  GROUP BY 1
),
c AS (
  SELECT CAST(date_trunc('month', start_leasing) AS DATE) AS month, count(*) AS leases
  FROM v2 WHERE service_configuration_id IS NULL OR service_configuration_id NOT IN (1, 3)
  GROUP BY 1
),
d AS (
  SELECT CAST(date_trunc('month', start_leasing) AS DATE) AS month,
         count(*) FILTER (WHERE contains(package_name, 'Plan Basis')) AS basis,
         count(*) FILTER (WHERE contains(package_name, 'Plan Komfort')) AS komfort,
         count(*) FILTER (WHERE contains(package_name, 'Plan Unlimited')) AS unlimited,
         count(*) FILTER (WHERE service_configuration_id IS NULL) AS no_service
  FROM v2 GROUP BY 1
),
e AS (
  SELECT CAST(date_trunc('month', start_leasing) AS DATE) AS month, count(*) AS leases_opt
  FROM v2 WHERE mandatory = false
    AND (service_configuration_id IS NULL OR service_configuration_id NOT IN (1, 3))
  GROUP BY 1
),
f AS (
  SELECT CAST(date_trunc('month', start_leasing) AS DATE) AS month,
         count(*) FILTER (WHERE contains(package_name, 'Plan Basis')) AS basis_opt,
         count(*) FILTER (WHERE contains(package_name, 'Plan Komfort')) AS komfort_opt,
         count(*) FILTER (WHERE contains(package_name, 'Plan Unlimited')) AS unlimited_opt,
         count(*) FILTER (WHERE service_configuration_id IS NULL) AS no_service_opt
  FROM v2 WHERE mandatory = false GROUP BY 1
)
SELECT a.month, a.new_contracts, a.new_employees, b.eligible_employees, c.leases, e.leases_opt,
       d.basis, d.komfort, d.unlimited, d.no_service,
       f.basis_opt, f.komfort_opt, f.unlimited_opt, f.no_service_opt
FROM a
FULL JOIN b ON b.month = a.month
FULL JOIN c ON c.month = COALESCE(a.month, b.month)
FULL JOIN d ON d.month = COALESCE(a.month, b.month, c.month)
FULL JOIN e ON e.month = COALESCE(a.month, b.month)
FULL JOIN f ON f.month = COALESCE(a.month, b.month, e.month)
ORDER BY a.month NULLS LAST
