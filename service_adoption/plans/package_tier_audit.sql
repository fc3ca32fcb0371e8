-- Every package and every unknown package id used by a V2 lease, against the tier rule.
WITH v2 AS (
  SELECT l.*, c.is_bike_service_mandatory AS mandatory, c.bike_service_consent_date AS consent_date,
         c.lrv_sign_date AS sign_date, b.name AS package_name
  FROM lr_contract_leasing l
  JOIN lr_contract c ON l.contract_id = c.id
  LEFT JOIN bike_service_configuration b ON b.id = l.service_configuration_id
  WHERE c.bike_services_version = '2.0'
    AND l.state IN ('active', 'ending')
    AND l.elv_change_type_id IS NULL
    AND l.create_date > CAST(COALESCE(c.bike_service_consent_date, DATE '2025-06-25') AS TIMESTAMP)
),
used AS (
  SELECT service_configuration_id AS package_id, count(*) AS v2_leases
  FROM v2 WHERE service_configuration_id IS NOT NULL GROUP BY 1
),
ids AS (
  SELECT id AS package_id FROM bike_service_configuration
  UNION SELECT package_id FROM used
)
SELECT i.package_id, b.name AS package_name, b.id IS NOT NULL AS known,
       CAST(COALESCE(contains(b.name, 'Plan Basis'), false) AS INTEGER)
         + CAST(COALESCE(contains(b.name, 'Plan Komfort'), false) AS INTEGER)
         + CAST(COALESCE(contains(b.name, 'Plan Unlimited'), false) AS INTEGER) AS tiers,
       i.package_id IN (1, 3) AS legacy,
       COALESCE(u.v2_leases, 0) AS v2_leases
FROM ids i
LEFT JOIN bike_service_configuration b ON b.id = i.package_id
LEFT JOIN used u ON u.package_id = i.package_id
