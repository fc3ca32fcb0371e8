-- For each contract and month, the record in force on every day on which one arrived; then summed per version.
WITH records AS (
  SELECT id AS contract_id, write_date AS dated, write_date AS received, 1 AS is_row, 0 AS change_seq, 'u' AS op,
         bike_services_version AS version, authorised_employee_count AS size, state_id FROM lr_contract
  UNION ALL
  SELECT contract_id, changed_at, received_at, 0, change_seq, op, bike_services_version, authorised_employee_count, state_id
  FROM (SELECT * FROM contract_changes QUALIFY row_number() OVER (PARTITION BY change_seq ORDER BY received_at) = 1)
),
months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(dated)), date_trunc('month', max(dated)), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM records
),
points AS (
  SELECT DISTINCT month, contract_id, greatest(CAST(received AS DATE), last_day(month)) AS known_on
  FROM months JOIN records ON dated < month + INTERVAL 1 MONTH
),
in_force AS (
  SELECT month, contract_id, known_on, CASE WHEN op <> 'd' AND state_id IN (5, 7, 8, 12, 13, 14, 16) THEN 1 ELSE 0 END AS counts, version, size
  FROM points JOIN records USING (contract_id)
  WHERE dated < month + INTERVAL 1 MONTH AND CAST(received AS DATE) <= known_on
  QUALIFY row_number() OVER (PARTITION BY month, contract_id, known_on ORDER BY dated DESC, is_row DESC, change_seq DESC) = 1
),
spans AS (SELECT *, lead(known_on) OVER (PARTITION BY month, contract_id ORDER BY known_on) AS until FROM in_force),
changes AS (
  SELECT month, version, known_on, sum(n) AS contracts, sum(n * coalesce(size, 0)) AS employees
  FROM (SELECT month, version, known_on, size, 1 AS n FROM spans WHERE counts = 1
        UNION ALL SELECT month, version, until, size, -1 FROM spans WHERE counts = 1 AND until IS NOT NULL)
  GROUP BY ALL
)
SELECT month, version, known_on, CAST(sum(contracts) OVER w AS BIGINT) AS contracts, CAST(sum(employees) OVER w AS BIGINT) AS employees
FROM changes WHERE contracts <> 0 OR employees <> 0
WINDOW w AS (PARTITION BY month, version ORDER BY known_on)
