-- Bookings per month and package: kept, cancelled or replaced, and how long the ended ones lasted.
WITH first_delivery AS (
  SELECT * FROM leasing_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1
),
held AS (
  SELECT lease_id, event_id, event_time, CASE WHEN event_type = 'package_booked' THEN service_configuration_id END AS package_id
  FROM first_delivery
  WHERE (event_type = 'package_booked' AND service_configuration_id IS NOT NULL) OR event_type = 'package_cancelled'
),
changed AS (
  SELECT * FROM held
  QUALIFY package_id IS DISTINCT FROM lag(package_id) OVER (PARTITION BY lease_id ORDER BY event_time, event_id)
),
stays AS (
  SELECT *, lead(event_time) OVER w AS ended_at, lead(package_id) OVER w AS next_package FROM changed
  WINDOW w AS (PARTITION BY lease_id ORDER BY event_time, event_id)
)
SELECT CAST(date_trunc('month', event_time) AS DATE) AS month, package_id, count(*) AS bookings,
       count(*) FILTER (ended_at IS NULL) AS kept,
       count(*) FILTER (ended_at IS NOT NULL AND next_package IS NULL) AS cancelled,
       count(*) FILTER (ended_at IS NOT NULL AND next_package IS NOT NULL) AS replaced,
       avg((epoch_us(ended_at) - epoch_us(event_time)) / 86400000000) AS mean_days
FROM stays WHERE package_id IS NOT NULL
GROUP BY 1, 2
