-- Live gated leases of all contracts per offer version.
WITH kept AS (
  SELECT c.bike_services_version AS version, l.service_configuration_id, b.name AS package_name
  FROM lr_contract_leasing l
  JOIN lr_contract c ON l.contract_id = c.id
  LEFT JOIN bike_service_configuration b ON b.id = l.service_configuration_id
  WHERE l.state IN ('active', 'ending') AND l.elv_change_type_id IS NULL
    AND l.create_date > CAST(COALESCE(c.bike_service_consent_date, DATE '2025-06-25') AS TIMESTAMP)
)
SELECT version, count(*) AS leases,
       count(*) FILTER (WHERE service_configuration_id IN (1, 3)) AS legacy_package,
       count(*) FILTER (WHERE contains(package_name, 'Plan Basis')) AS basis,
       count(*) FILTER (WHERE contains(package_name, 'Plan Komfort')) AS komfort,
       count(*) FILTER (WHERE contains(package_name, 'Plan Unlimited')) AS unlimited,
       count(*) FILTER (WHERE service_configuration_id IS NULL) AS no_service
FROM kept GROUP BY version
