-- For each lease and month, the value last set for its state, package and change type; live ones counted per package.
WITH events AS (
  SELECT * FROM leasing_events SEMI JOIN lr_contract_leasing l ON l.id = lease_id
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1
),
sets AS (
  SELECT id AS lease_id, write_date AS dated, 1 AS is_row, 0 AS event_id, unnest(['state', 'package', 'change']) AS field,
         unnest([state, CAST(service_configuration_id AS VARCHAR), CAST(elv_change_type_id AS VARCHAR)]) AS value
  FROM lr_contract_leasing
  UNION ALL SELECT lease_id, event_time, 0, event_id, 'state', state FROM events WHERE state IS NOT NULL
  UNION ALL SELECT lease_id, event_time, 0, event_id, 'package',
                   CASE WHEN event_type = 'package_booked' THEN CAST(service_configuration_id AS VARCHAR) END
            FROM events WHERE event_type IN ('package_booked', 'package_cancelled')
  UNION ALL SELECT lease_id, event_time, 0, event_id, 'change', CAST(elv_change_type_id AS VARCHAR)
            FROM events WHERE event_type = 'change_requested'
),
dated AS (SELECT write_date AS moment FROM lr_contract_leasing UNION ALL SELECT event_time FROM events),
months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(moment)), date_trunc('month', max(moment)), INTERVAL 1 MONTH)) AS DATE) AS month FROM dated
),
latest AS (
  SELECT month, lease_id, field, value FROM months JOIN sets ON dated < month + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY month, lease_id, field ORDER BY dated DESC, is_row DESC, event_id DESC) = 1
),
leases AS (
  SELECT month, lease_id, max(value) FILTER (field = 'state') AS state, max(value) FILTER (field = 'package') AS package,
         max(value) FILTER (field = 'change') AS change
  FROM latest GROUP BY ALL
)
SELECT month, CAST(package AS BIGINT) AS package_id, count(*) AS leases
FROM leases WHERE state IN ('active', 'ending') AND change IS NULL GROUP BY ALL
