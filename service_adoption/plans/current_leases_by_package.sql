-- Live current-offer leases per booked package.
WITH v2 AS (
  SELECT l.*, c.is_bike_service_mandatory AS mandatory, c.bike_service_consent_date AS consent_date,
         c.lrv_sign_date AS sign_date, b.name AS package_name
  FROM lr_contract_leasing l
  JOIN lr_contract c ON l.contract_id = c.id
  LEFT JOIN bike_service_configuration b ON b.id = l.service_configuration_id
  WHERE c.bike_services_version = '2.0'
    AND l.state IN ('active', 'ending')
    AND l.elv_change_type_id IS NULL
    AND l.create_date > CAST(COALESCE(c.bike_service_consent_date, DATE '2025-06-25') AS TIMESTAMP)
)
SELECT service_configuration_id AS package_id, package_name, count(*) AS leases
FROM v2 GROUP BY 1, 2
