-- Package bookings by the contract's offer version when booked and now.
WITH first_change AS (
  SELECT * FROM contract_changes QUALIFY row_number() OVER (PARTITION BY change_seq ORDER BY received_at) = 1
),
records AS (
  SELECT id AS contract_id, write_date AS dated, 1 AS is_row, 0 AS change_seq, bike_services_version AS version FROM lr_contract
  UNION ALL
  SELECT contract_id, changed_at, 0, change_seq, CASE WHEN op <> 'd' THEN bike_services_version END FROM first_change
),
booking AS (
  SELECT * FROM (SELECT * FROM leasing_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1)
  WHERE event_type = 'package_booked'
),
now_version AS (
  SELECT contract_id, version FROM records
  QUALIFY row_number() OVER (PARTITION BY contract_id ORDER BY dated DESC, is_row DESC, change_seq DESC) = 1
),
then_version AS (
  SELECT b.event_id, r.version FROM booking b JOIN records r ON r.contract_id = b.contract_id AND r.dated <= b.event_time
  QUALIFY row_number() OVER (PARTITION BY b.event_id ORDER BY r.dated DESC, r.is_row DESC, r.change_seq DESC) = 1
)
SELECT CAST(date_trunc('month', b.event_time) AS DATE) AS month, b.service_configuration_id AS package_id,
       t.version AS version_then, n.version AS version_now, count(*) AS bookings
FROM booking b LEFT JOIN then_version t USING (event_id) LEFT JOIN now_version n ON n.contract_id = b.contract_id
GROUP BY 1, 2, 3, 4
