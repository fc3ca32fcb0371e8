-- Sized contracts and their employees per version among the 4000 largest running ones.
WITH candidates AS (
  SELECT DISTINCT c.id AS contract_id, c.authorised_employee_count AS employee_count,
         c.bike_services_version AS version, c.partner_id, p.name AS partner_name
  FROM lr_contract c JOIN res_partner p ON c.partner_id = p.id
  WHERE c.state_id IN (5, 7, 8, 12, 13, 14, 16)
),
top AS (
  SELECT * FROM candidates
  ORDER BY employee_count DESC NULLS FIRST, contract_id, version NULLS FIRST, partner_id NULLS FIRST,
           partner_name NULLS FIRST
  LIMIT 4000
)
SELECT count(employee_count) AS contracts, CAST(sum(employee_count) AS BIGINT) AS employees, version
FROM top GROUP BY version
