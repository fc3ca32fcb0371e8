-- Current-offer lease count per creation week inside September 2025, per month elsewhere.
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
SELECT CAST(CASE WHEN date_trunc('month', CAST(create_date AS DATE)) = DATE '2025-09-01'
                 THEN date_trunc('week', CAST(create_date AS DATE))
                 ELSE date_trunc('month', CAST(create_date AS DATE)) END AS DATE) AS month,
       count(*) AS leases
FROM v2 WHERE (service_configuration_id IS NULL OR service_configuration_id NOT IN (1, 3)) GROUP BY 1
