-- Current-offer contracts signed before the switch without a consent option.
SELECT c.partner_id, c.bike_service_consent_option AS consent_option, p.name AS partner_name
FROM lr_contract c JOIN res_partner p ON c.partner_id = p.id
WHERE c.lrv_sign_date < DATE '2025-06-25' AND c.bike_services_version = '2.0'
  AND c.bike_service_consent_option IS NULL
