-- Leases whose id is present and unique, under working column names.
WITH counted AS (SELECT *, count(*) OVER (PARTITION BY id) AS n FROM lr_contract_leasing)
SELECT id AS lease_id, name, contract_id, create_date AS created_at, start_leasing AS start_date, state,
       service_configuration_id AS package_id, elv_change_type_id AS change_type_id, elv_changed AS changed
FROM counted WHERE id IS NOT NULL AND n = 1
