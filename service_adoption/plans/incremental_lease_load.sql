-- The lease table after all incremental runs: each id's latest write.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY write_date DESC) AS rn FROM lr_contract_leasing
)
SELECT id AS lease_id, name, contract_id, create_date AS created_at, start_leasing AS start_date, state,
       service_configuration_id AS package_id, elv_change_type_id AS change_type_id, elv_changed AS changed
FROM ranked WHERE rn = 1
