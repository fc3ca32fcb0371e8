-- Legacy-offer conversion dataset: four monthly parts joined on the start month.
WITH v1 AS (
  SELECT l.*, c.is_bike_service_mandatory AS mandatory, c.bike_service_consent_date AS consent_date,
         c.lrv_sign_date AS sign_date
  FROM lr_contract_leasing l
  JOIN lr_contract c ON l.contract_id = c.id
  WHERE c.bike_services_version = '1.0'
    AND l.state IN ('active', 'ending')
    AND l.elv_change_type_id IS NULL
    AND l.create_date > CAST(COALESCE(c.bike_service_consent_date, DATE '2025-06-25') AS TIMESTAMP)
    AND l.start_leasing > DATE '2025-06-25'
),
all_leases AS (
  SELECT CAST(date_trunc('month', start_leasing) AS DATE) AS month,
         count(*) FILTER (WHERE service_configuration_id IS NULL OR service_configuration_id IN (1, 3)) AS leases
  FROM v1 GROUP BY 1
),
opt_leases AS (
  SELECT CAST(date_trunc('month', start_leasing) AS DATE) AS month,
         count(*) FILTER (WHERE service_configuration_id IS NULL OR service_configuration_id IN (1, 3)) AS leases_opt
  FROM v1 WHERE mandatory = false GROUP BY 1
),
split AS (
  SELECT CAST(date_trunc('month', start_leasing) AS DATE) AS month,
         count(*) FILTER (WHERE service_configuration_id = 1) AS inspection,
         count(*) FILTER (WHERE service_configuration_id = 3) AS full_service,
         count(*) FILTER (WHERE service_configuration_id IS NULL) AS no_service
  FROM v1 GROUP BY 1
),
split_opt AS (
  SELECT CAST(date_trunc('month', start_leasing) AS DATE) AS month,
         count(*) FILTER (WHERE service_configuration_id = 1) AS inspection_opt,
         count(*) FILTER (WHERE service_configuration_id = 3) AS full_service_opt,
         count(*) FILTER (WHERE service_configuration_id IS NULL) AS no_service_opt
  FROM v1 WHERE mandatory = false GROUP BY 1
)
SELECT a.month, a.leases, o.leases_opt, s.inspection, s.full_service, s.no_service,
       so.inspection_opt, so.full_service_opt, so.no_service_opt
FROM all_leases a
LEFT JOIN opt_leases o ON o.month = a.month
LEFT JOIN split s ON s.month = a.month
LEFT JOIN split_opt so ON so.month = a.month
ORDER BY a.month
