-- Each lease event once, as its earliest delivery.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS rn FROM leasing_events
)
SELECT event_id, lease_id, contract_id, event_type, event_time, received_at, state,
       service_configuration_id, elv_change_type_id, source, note
FROM ranked WHERE rn = 1
