-- Contract table after the change feed: latest change per contract wins (as first delivered),
-- deletes remove.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY contract_id ORDER BY changed_at DESC, change_seq DESC, received_at) AS rn
  FROM contract_changes
),
winner AS (SELECT * FROM ranked WHERE rn = 1),
kept_base AS (
  SELECT b.* FROM lr_contract b LEFT JOIN winner w ON w.contract_id = b.id
  WHERE w.contract_id IS NULL OR w.changed_at <= b.write_date
),
changed AS (
  SELECT w.contract_id AS id, w.partner_id, w.lrv_sign_date, w.bike_services_version,
         w.bike_service_consent_date, w.bike_service_consent_option, w.bike_service_consent_status,
         w.is_bike_service_mandatory, w.authorised_employee_count, w.state_id, w.changed_at AS write_date
  FROM winner w LEFT JOIN lr_contract b ON b.id = w.contract_id
  WHERE w.op <> 'd' AND (b.id IS NULL OR w.changed_at > b.write_date)
)
SELECT id, partner_id, lrv_sign_date, bike_services_version, bike_service_consent_date, bike_service_consent_option,
       bike_service_consent_status, is_bike_service_mandatory, authorised_employee_count, state_id, write_date FROM kept_base
UNION ALL
SELECT id, partner_id, lrv_sign_date, bike_services_version, bike_service_consent_date, bike_service_consent_option,
       bike_service_consent_status, is_bike_service_mandatory, authorised_employee_count, state_id, write_date FROM changed
