-- Contracts whose id is present and unique, under working column names.
WITH counted AS (SELECT *, count(*) OVER (PARTITION BY id) AS n FROM lr_contract)
SELECT id, partner_id, lrv_sign_date AS sign_date, bike_services_version AS version,
       bike_service_consent_date AS consent_date, bike_service_consent_option AS consent_option,
       bike_service_consent_status AS consent_status, is_bike_service_mandatory AS is_mandatory,
       authorised_employee_count AS employee_count, state_id
FROM counted WHERE id IS NOT NULL AND n = 1
