-- Current-offer contracts signed before the switch per calendar year and ISO week of consent.
SELECT CAST(year(bike_service_consent_date) AS INTEGER) AS year,
       CAST(weekofyear(bike_service_consent_date) AS INTEGER) AS week, count(*) AS contracts
FROM lr_contract
WHERE lrv_sign_date < DATE '2025-06-25' AND bike_services_version = '2.0'
GROUP BY 1, 2 ORDER BY 1 NULLS LAST, 2 NULLS LAST
