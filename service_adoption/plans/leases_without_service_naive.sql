-- The rough count: no consent fallback, changed leases included.
SELECT count(*) AS leases
FROM lr_contract_leasing l JOIN lr_contract c ON l.contract_id = c.id
WHERE c.bike_services_version = '2.0' AND l.state IN ('active', 'ending')
  AND l.create_date > CAST(c.bike_service_consent_date AS TIMESTAMP)
  AND l.service_configuration_id IS NULL
