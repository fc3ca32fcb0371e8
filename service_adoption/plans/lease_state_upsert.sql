-- Lease state and package after applying events later than the lease's write time.
WITH events AS (SELECT DISTINCT * EXCLUDE (received_at) FROM leasing_events),
applying AS (
  SELECT e.* FROM events e JOIN lr_contract_leasing l ON l.id = e.lease_id
  WHERE e.event_time > l.write_date
),
last_state AS (
  SELECT lease_id, state FROM (
    SELECT lease_id, state,
           row_number() OVER (PARTITION BY lease_id ORDER BY event_time DESC, event_id DESC) AS rn
    FROM applying WHERE state IS NOT NULL) s WHERE rn = 1
),
last_package AS (
  SELECT lease_id, CASE WHEN event_type = 'package_booked' THEN service_configuration_id END AS package FROM (
    SELECT lease_id, event_type, service_configuration_id,
           row_number() OVER (PARTITION BY lease_id ORDER BY event_time DESC, event_id DESC) AS rn
    FROM applying WHERE event_type IN ('package_booked', 'package_cancelled')) p WHERE rn = 1
),
last_time AS (SELECT lease_id, max(event_time) AS t FROM applying GROUP BY lease_id)
SELECT l.id AS lease_id, COALESCE(s.state, l.state) AS state,
       CASE WHEN p.lease_id IS NOT NULL THEN p.package ELSE l.service_configuration_id END
         AS service_configuration_id,
       COALESCE(t.t, l.write_date) AS updated_at
FROM lr_contract_leasing l
LEFT JOIN last_state s ON s.lease_id = l.id
LEFT JOIN last_package p ON p.lease_id = l.id
LEFT JOIN last_time t ON t.lease_id = l.id
