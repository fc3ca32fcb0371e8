-- Running contracts that haven't moved, largest first, with the employees reached after each.
WITH running AS (
  SELECT id, partner_id, CAST(coalesce(authorised_employee_count, 0) AS BIGINT) AS employees,
         coalesce(bike_services_version = '2.0', false) AS moved
  FROM lr_contract WHERE state_id IN (5, 7, 8, 12, 13, 14, 16)
),
totals AS (SELECT sum(employees) AS total, coalesce(sum(employees) FILTER (moved), 0) AS already FROM running),
ranked AS (
  SELECT row_number() OVER w AS position, id, partner_id, employees, already + sum(employees) OVER w AS reached, total
  FROM running, totals WHERE NOT moved WINDOW w AS (ORDER BY employees DESC, id ROWS UNBOUNDED PRECEDING)
)
SELECT position, id AS contract_id, partner_id, employees, CAST(reached AS BIGINT) AS employees_reached,
       CASE WHEN total <> 0 THEN reached / total END AS share_reached, 10 * (reached - employees) < 7 * total AS needed
FROM ranked
