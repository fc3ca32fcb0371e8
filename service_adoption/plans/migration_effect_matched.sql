-- Booking rates of each migrated contract and of all its peers together, averaged per consent month.
WITH leases AS (
  SELECT contract_id, create_date, service_configuration_id IS NOT NULL AS booked FROM lr_contract_leasing
  WHERE state IN ('active', 'ending') AND elv_change_type_id IS NULL
),
contracts AS (
  SELECT id, bike_services_version AS version, bike_service_consent_date AS consent,
         {'y': year(lrv_sign_date), 'm': coalesce(CAST(is_bike_service_mandatory AS VARCHAR), '-'),
          'd': coalesce(length(CAST(authorised_employee_count AS VARCHAR)), 0)} AS traits
  FROM lr_contract WHERE lrv_sign_date < DATE '2025-06-25'
),
migrated AS (SELECT * FROM contracts WHERE version = '2.0' AND consent IS NOT NULL),
own AS (
  SELECT m.id, avg(CAST(booked AS INT)) FILTER (create_date <= CAST(consent AS TIMESTAMP)) AS own_before,
         avg(CAST(booked AS INT)) FILTER (create_date > CAST(consent AS TIMESTAMP)) AS own_after
  FROM migrated m JOIN leases ON contract_id = m.id GROUP BY m.id
),
peers AS (
  SELECT m.id, avg(CAST(booked AS INT)) FILTER (create_date <= CAST(m.consent AS TIMESTAMP)) AS peers_before,
         avg(CAST(booked AS INT)) FILTER (create_date > CAST(m.consent AS TIMESTAMP)) AS peers_after
  FROM migrated m JOIN contracts p ON p.traits = m.traits AND p.version = '1.0' AND p.consent IS NULL
  JOIN leases ON contract_id = p.id GROUP BY m.id
)
SELECT CAST(date_trunc('month', consent) AS DATE) AS month, count(*) AS contracts, avg(own_before) AS own_before, avg(own_after) AS own_after,
       avg(peers_before) AS peers_before, avg(peers_after) AS peers_after,
       (avg(own_after) - avg(own_before)) - (avg(peers_after) - avg(peers_before)) AS effect
FROM migrated JOIN own USING (id) JOIN peers USING (id)
WHERE own_before IS NOT NULL AND own_after IS NOT NULL AND peers_before IS NOT NULL AND peers_after IS NOT NULL
GROUP BY 1
