-- Contracts signed before the switch whose employer opted out.
SELECT count(*) AS contracts FROM lr_contract
WHERE lrv_sign_date < DATE '2025-06-25' AND bike_service_consent_option = 'opt-out'
