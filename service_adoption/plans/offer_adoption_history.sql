-- Running contracts and entitled employees per offer version at the end of every month.
WITH first_delivery AS (
  SELECT * FROM contract_changes QUALIFY row_number() OVER (PARTITION BY change_seq ORDER BY received_at) = 1
),
records AS (
  SELECT id AS contract_id, write_date AS dated, 1 AS is_row, 0 AS change_seq, 'u' AS op, bike_services_version,
         authorised_employee_count, state_id FROM lr_contract
  UNION ALL
  SELECT contract_id, changed_at, 0, change_seq, op, bike_services_version, authorised_employee_count, state_id
  FROM first_delivery
),
months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(dated)), date_trunc('month', max(dated)), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM records
),
latest AS (
  SELECT m.month, r.* FROM months m JOIN records r ON r.dated < m.month + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY m.month, r.contract_id ORDER BY r.dated DESC, r.is_row DESC, r.change_seq DESC) = 1
)
SELECT month, bike_services_version AS version, count(*) AS contracts, sum(authorised_employee_count) AS employees
FROM latest WHERE op <> 'd' AND state_id IN (5, 7, 8, 12, 13, 14, 16)
GROUP BY 1, 2
