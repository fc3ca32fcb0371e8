-- Live current-offer leases per start month by tier name and no service.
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
SELECT CAST(date_trunc('month', start_leasing) AS DATE) AS month,
       count(*) FILTER (WHERE contains(package_name, 'Plan Basis')) AS basis,
       count(*) FILTER (WHERE contains(package_name, 'Plan Komfort')) AS komfort,
       count(*) FILTER (WHERE contains(package_name, 'Plan Unlimited')) AS unlimited,
       count(*) FILTER (WHERE service_configuration_id IS NULL) AS no_service
FROM v2 GROUP BY 1
