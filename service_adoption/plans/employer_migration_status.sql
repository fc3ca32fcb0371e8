-- Per employer: contracts by version, opt-outs, employees and population leases.
WITH v1 AS (
  SELECT l.contract_id, count(*) AS v1_leases
  FROM lr_contract_leasing l JOIN lr_contract c ON l.contract_id = c.id
  WHERE c.bike_services_version = '1.0' AND l.state IN ('active', 'ending') AND l.elv_change_type_id IS NULL
    AND l.create_date > CAST(COALESCE(c.bike_service_consent_date, DATE '2025-06-25') AS TIMESTAMP)
    AND l.start_leasing > DATE '2025-06-25'
  GROUP BY 1
),
v2 AS (
  SELECT l.contract_id, count(*) AS v2_leases
  FROM lr_contract_leasing l JOIN lr_contract c ON l.contract_id = c.id
  WHERE c.bike_services_version = '2.0' AND l.state IN ('active', 'ending') AND l.elv_change_type_id IS NULL
    AND l.create_date > CAST(COALESCE(c.bike_service_consent_date, DATE '2025-06-25') AS TIMESTAMP)
  GROUP BY 1
),
per_contract AS (
  SELECT c.*, (SELECT sum(v1_leases) FROM v1 WHERE v1.contract_id = c.id) AS v1_leases,
         (SELECT sum(v2_leases) FROM v2 WHERE v2.contract_id = c.id) AS v2_leases
  FROM lr_contract c
)
SELECT c.partner_id, p.name AS partner_name, count(*) AS contracts,
       count(*) FILTER (WHERE c.bike_services_version = '1.0') AS legacy_contracts,
       count(*) FILTER (WHERE c.bike_services_version = '2.0') AS current_contracts,
       count(*) FILTER (WHERE c.bike_service_consent_option = 'opt-out') AS opted_out_contracts,
       CAST(sum(c.authorised_employee_count) AS BIGINT) AS employees,
       CAST(sum(c.authorised_employee_count) FILTER (WHERE c.bike_services_version = '2.0') AS BIGINT)
         AS current_employees,
       CAST(COALESCE(sum(c.v1_leases), 0) AS BIGINT) AS v1_leases,
       CAST(COALESCE(sum(c.v2_leases), 0) AS BIGINT) AS v2_leases
FROM per_contract c JOIN res_partner p ON c.partner_id = p.id
GROUP BY 1, 2
