-- Live gated current-offer leases still on a legacy package, not created on the service start day.
WITH kept AS (
  SELECT l.name AS lease_name, l.elv_change_type_id AS change_type_id, e.name AS change_type_name,
         l.elv_changed AS changed, b.name AS package_name, p.name AS partner_name,
         c.lrv_sign_date AS sign_date, l.create_date AS created_at,
         COALESCE(c.bike_service_consent_date, c.lrv_sign_date) AS service_start
  FROM lr_contract_leasing l
  JOIN lr_contract c ON l.contract_id = c.id
  JOIN res_partner p ON c.partner_id = p.id
  LEFT JOIN bike_service_configuration b ON b.id = l.service_configuration_id
  LEFT JOIN elv_change_type e ON e.id = l.elv_change_type_id
  WHERE c.bike_services_version = '2.0'
    AND l.state IN ('active', 'ending') AND l.elv_change_type_id IS NULL
    AND l.create_date > CAST(COALESCE(c.bike_service_consent_date, DATE '2025-06-25') AS TIMESTAMP)
    AND l.service_configuration_id IN (1, 3)
    AND CAST(l.create_date AS DATE) <> COALESCE(c.bike_service_consent_date, c.lrv_sign_date)
)
SELECT lease_name, change_type_id, change_type_name, changed, package_name, partner_name, sign_date,
       created_at,
       CAST(trunc((epoch_us(created_at) - epoch_us(CAST(sign_date AS TIMESTAMP))) / 1000000.0) AS BIGINT)
         AS seconds_since_signing,
       service_start,
       CAST(date_diff('day', service_start, CAST(created_at AS DATE)) AS INTEGER) AS days_since_service_start
FROM kept
