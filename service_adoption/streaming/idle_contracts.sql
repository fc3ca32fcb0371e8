-- Running current-offer contracts without a booking since consent, 90 days of which have passed at the latest event.
WITH events AS (
  SELECT * FROM leasing_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1
)
SELECT id AS contract_id, partner_id, bike_service_consent_date AS consent_date, bike_service_consent_date + 90 AS overdue_since
FROM lr_contract c
WHERE bike_services_version = '2.0' AND state_id IN (5, 7, 8, 12, 13, 14, 16) AND bike_service_consent_date IS NOT NULL
  AND CAST(bike_service_consent_date + 90 AS TIMESTAMP) <= (SELECT max(event_time) FROM events)
  AND NOT EXISTS (SELECT 1 FROM events e WHERE e.contract_id = c.id AND event_type = 'package_booked'
                  AND event_time > CAST(bike_service_consent_date AS TIMESTAMP))
