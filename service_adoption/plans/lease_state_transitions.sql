-- Lease state changes per month: previous and new state; an event that repeats the state is no change.
WITH first_delivery AS (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS rn FROM leasing_events
),
states AS (
  SELECT lease_id, event_id, event_time, state,
         lag(state) OVER (PARTITION BY lease_id ORDER BY event_time, event_id) AS from_state
  FROM first_delivery WHERE rn = 1 AND state IS NOT NULL
)
SELECT CAST(date_trunc('month', event_time) AS DATE) AS month, from_state, state AS to_state,
       count(*) AS transitions
FROM states WHERE from_state IS DISTINCT FROM state GROUP BY 1, 2, 3
