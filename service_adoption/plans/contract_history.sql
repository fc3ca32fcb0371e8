-- Validity periods of each contract's after-images from the change feed.
WITH per_instant AS (
  SELECT *, row_number() OVER (PARTITION BY contract_id, changed_at ORDER BY change_seq DESC, received_at) AS rn
  FROM contract_changes
),
kept AS (
  SELECT *, lead(changed_at) OVER (PARTITION BY contract_id ORDER BY changed_at) AS valid_to
  FROM per_instant WHERE rn = 1
)
SELECT contract_id, change_seq, changed_at AS valid_from, valid_to, valid_to IS NULL AS is_current,
       bike_services_version, bike_service_consent_date, bike_service_consent_option,
       bike_service_consent_status, authorised_employee_count, state_id
FROM kept WHERE op <> 'd'
