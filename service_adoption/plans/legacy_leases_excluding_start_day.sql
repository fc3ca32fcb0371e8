-- Legacy-offer lease count without leases created on the service start day.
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
)
SELECT CAST(date_trunc('month', start_leasing) AS DATE) AS month,
       count(*) FILTER (WHERE service_configuration_id IS NULL OR service_configuration_id IN (1, 3)) AS leases
FROM v1
WHERE CAST(create_date AS DATE) <> COALESCE(consent_date, sign_date)
GROUP BY 1
