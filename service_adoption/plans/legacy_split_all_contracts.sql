-- Package split of all live leases starting after the switch date; no contract lookup.
SELECT CAST(date_trunc('month', start_leasing) AS DATE) AS month,
       count(*) FILTER (WHERE service_configuration_id = 1) AS inspection,
       count(*) FILTER (WHERE service_configuration_id = 3) AS full_service,
       count(*) FILTER (WHERE service_configuration_id IS NULL) AS no_service
FROM lr_contract_leasing
WHERE state IN ('active', 'ending') AND elv_change_type_id IS NULL
  AND start_leasing > DATE '2025-06-25'
GROUP BY 1
ORDER BY 1
