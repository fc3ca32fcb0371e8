-- Contracts signed before the switch per version, consent option and status.
SELECT bike_services_version AS version, bike_service_consent_option AS consent_option,
       bike_service_consent_status AS consent_status, count(*) AS contracts
FROM lr_contract WHERE lrv_sign_date < DATE '2025-06-25'
GROUP BY 1, 2, 3
