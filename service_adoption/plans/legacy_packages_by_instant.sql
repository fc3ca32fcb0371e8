-- Legacy-package leases per package and exact creation instant, labelled by month.
WITH lp AS (
  SELECT l.create_date, l.service_configuration_id, b.name AS package_name
  FROM lr_contract_leasing l
  JOIN lr_contract c ON l.contract_id = c.id
  LEFT JOIN bike_service_configuration b ON b.id = l.service_configuration_id
  WHERE c.bike_services_version = '1.0'
    AND l.state IN ('active', 'ending') AND l.elv_change_type_id IS NULL
    AND l.start_leasing > DATE '2025-06-25'
    AND l.service_configuration_id IN (1, 3)
),
per_instant AS (
  SELECT service_configuration_id, package_name, create_date, count(*) AS leases
  FROM lp GROUP BY service_configuration_id, package_name, create_date
)
SELECT CAST(date_trunc('month', create_date) AS DATE) AS month, leases,
       service_configuration_id AS package_id, package_name
FROM per_instant
