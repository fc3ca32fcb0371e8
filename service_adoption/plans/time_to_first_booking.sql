-- Share of migrated contracts still without a booking, by days since consent.
WITH last AS (SELECT CAST(max(create_date) AS DATE) AS day FROM lr_contract_leasing),
watched AS (
  SELECT c.id, min(CAST(l.create_date AS DATE)) AS booked_on, c.bike_service_consent_date AS consent, last.day AS last_day
  FROM lr_contract c, last
  LEFT JOIN lr_contract_leasing l
    ON l.contract_id = c.id AND l.state IN ('active', 'ending') AND l.elv_change_type_id IS NULL
   AND l.service_configuration_id IS NOT NULL AND l.create_date > CAST(c.bike_service_consent_date AS TIMESTAMP)
  WHERE c.lrv_sign_date < DATE '2025-06-25' AND c.bike_services_version = '2.0' AND c.bike_service_consent_date <= last.day
  GROUP BY ALL
),
spans AS (SELECT CAST(coalesce(booked_on, last_day) - consent AS INT) AS days, booked_on IS NOT NULL AS booked FROM watched),
steps AS (
  SELECT days, (SELECT count(*) FROM spans o WHERE o.days >= s.days) AS at_risk, count(*) AS booked
  FROM spans s WHERE booked GROUP BY days
)
SELECT days, at_risk, booked, product(1 - booked / at_risk) OVER (ORDER BY days) AS waiting_share FROM steps
