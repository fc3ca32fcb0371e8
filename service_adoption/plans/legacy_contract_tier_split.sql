-- Current tiers booked on live leases of legacy-offer contracts, per creation month.
WITH kept AS (
  SELECT l.create_date, l.service_configuration_id, b.name AS package_name
  FROM lr_contract_leasing l
  JOIN lr_contract c ON l.contract_id = c.id
  LEFT JOIN bike_service_configuration b ON b.id = l.service_configuration_id
  WHERE c.bike_services_version = '1.0'
    AND l.state IN ('active', 'ending') AND l.elv_change_type_id IS NULL
    AND l.start_leasing > DATE '2025-06-25'
)
SELECT CAST(date_trunc('month', create_date) AS DATE) AS month,
       count(*) FILTER (WHERE contains(package_name, 'Plan Basis')) AS basis,
       count(*) FILTER (WHERE contains(package_name, 'Plan Komfort')) AS komfort,
       count(*) FILTER (WHERE contains(package_name, 'Plan Unlimited')) AS unlimited,
       count(*) FILTER (WHERE service_configuration_id IS NULL) AS no_service
FROM kept GROUP BY 1
