-- Booking rates per offer, scope, month and package.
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
),
months AS (
  SELECT month FROM a UNION SELECT month FROM b UNION SELECT month FROM c
  UNION SELECT month FROM d UNION SELECT month FROM e UNION SELECT month FROM f
),
aligned AS (
  SELECT m.month, a.new_contracts, a.new_employees, b.eligible_employees, c.leases, e.leases_opt,
         d.basis, d.komfort, d.unlimited, d.no_service,
         f.basis_opt, f.komfort_opt, f.unlimited_opt, f.no_service_opt
  FROM months m
  LEFT JOIN a ON a.month IS NOT DISTINCT FROM m.month
  LEFT JOIN b ON b.month IS NOT DISTINCT FROM m.month
  LEFT JOIN c ON c.month IS NOT DISTINCT FROM m.month
  LEFT JOIN d ON d.month IS NOT DISTINCT FROM m.month
  LEFT JOIN e ON e.month IS NOT DISTINCT FROM m.month
  LEFT JOIN f ON f.month IS NOT DISTINCT FROM m.month
),
legacy_v1 AS (
  SELECT l.*, c.is_bike_service_mandatory AS mandatory
  FROM lr_contract_leasing l
  JOIN lr_contract c ON l.contract_id = c.id
  WHERE c.bike_services_version = '1.0'
    AND l.state IN ('active', 'ending') AND l.elv_change_type_id IS NULL
    AND l.create_date > CAST(COALESCE(c.bike_service_consent_date, DATE '2025-06-25') AS TIMESTAMP)
    AND l.start_leasing > DATE '2025-06-25'
),
legacy AS (
  SELECT CAST(date_trunc('month', start_leasing) AS DATE) AS month,
    count(*) FILTER (WHERE service_configuration_id IS NULL OR service_configuration_id IN (1, 3)) AS leases,
    count(*) FILTER (WHERE service_configuration_id = 1) AS inspection,
    count(*) FILTER (WHERE service_configuration_id = 3) AS full_service,
    count(*) FILTER (WHERE service_configuration_id IS NULL) AS no_service,
    CASE WHEN count(*) FILTER (WHERE mandatory = false) > 0 THEN
      count(*) FILTER (WHERE mandatory = false AND (service_configuration_id IS NULL OR service_configuration_id IN (1, 3))) END AS leases_opt,
    CASE WHEN count(*) FILTER (WHERE mandatory = false) > 0 THEN
      count(*) FILTER (WHERE mandatory = false AND service_configuration_id = 1) END AS inspection_opt,
    CASE WHEN count(*) FILTER (WHERE mandatory = false) > 0 THEN
      count(*) FILTER (WHERE mandatory = false AND service_configuration_id = 3) END AS full_service_opt,
    CASE WHEN count(*) FILTER (WHERE mandatory = false) > 0 THEN
      count(*) FILTER (WHERE mandatory = false AND service_configuration_id IS NULL) END AS no_service_opt
  FROM legacy_v1 GROUP BY 1
),
long AS (
  SELECT 'legacy' AS version, 'all' AS scope, month, 'inspection' AS package, inspection AS booked, leases FROM legacy
  UNION ALL SELECT 'legacy', 'all', month, 'full_service', full_service, leases FROM legacy
  UNION ALL SELECT 'legacy', 'all', month, 'no_service', no_service, leases FROM legacy
  UNION ALL SELECT 'legacy', 'all', month, 'any', inspection + full_service, leases FROM legacy
  UNION ALL SELECT 'legacy', 'optional', month, 'inspection', inspection_opt, leases_opt FROM legacy
  UNION ALL SELECT 'legacy', 'optional', month, 'full_service', full_service_opt, leases_opt FROM legacy
  UNION ALL SELECT 'legacy', 'optional', month, 'no_service', no_service_opt, leases_opt FROM legacy
  UNION ALL SELECT 'legacy', 'optional', month, 'any', inspection_opt + full_service_opt, leases_opt FROM legacy
  UNION ALL SELECT 'current', 'all', month, 'basis', basis, leases FROM aligned
  UNION ALL SELECT 'current', 'all', month, 'komfort', komfort, leases FROM aligned
  UNION ALL SELECT 'current', 'all', month, 'unlimited', unlimited, leases FROM aligned
  UNION ALL SELECT 'current', 'all', month, 'no_service', no_service, leases FROM aligned
  UNION ALL SELECT 'current', 'all', month, 'any', basis + komfort + unlimited, leases FROM aligned
  UNION ALL SELECT 'current', 'optional', month, 'basis', basis_opt, leases_opt FROM aligned
  UNION ALL SELECT 'current', 'optional', month, 'komfort', komfort_opt, leases_opt FROM aligned
  UNION ALL SELECT 'current', 'optional', month, 'unlimited', unlimited_opt, leases_opt FROM aligned
  UNION ALL SELECT 'current', 'optional', month, 'no_service', no_service_opt, leases_opt FROM aligned
  UNION ALL SELECT 'current', 'optional', month, 'any', basis_opt + komfort_opt + unlimited_opt, leases_opt FROM aligned
)
SELECT version, scope, month, package, CAST(booked AS BIGINT) AS booked, CAST(leases AS BIGINT) AS leases,
       CASE WHEN leases <> 0 THEN CAST(booked AS DOUBLE) / CAST(leases AS DOUBLE) END AS rate
FROM long
