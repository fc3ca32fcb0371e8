-- On-time lease events per day and type: an event counts once, by its earliest delivery.
WITH first_delivery AS (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS rn FROM leasing_events
)
SELECT CAST(event_time AS DATE) AS event_date, event_type, count(*) AS events
FROM first_delivery
WHERE rn = 1 AND received_at <= event_time + INTERVAL 3 DAY
GROUP BY 1, 2
