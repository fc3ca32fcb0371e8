-- Consent fields of every contract signed before the switch.
SELECT bike_service_consent_option AS consent_option, bike_service_consent_status AS consent_status,
       bike_services_version AS version, bike_service_consent_date AS consent_date,
       lrv_sign_date AS sign_date
FROM lr_contract WHERE lrv_sign_date < DATE '2025-06-25'
