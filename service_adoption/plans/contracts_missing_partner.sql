-- Contracts whose employer reference is missing or unknown.
SELECT c.id AS contract_id, c.partner_id, c.bike_services_version AS version,
       c.authorised_employee_count AS employee_count, c.state_id,
       CASE WHEN c.partner_id IS NULL THEN 'no_partner_id' ELSE 'unknown_partner' END AS reason
FROM lr_contract c
WHERE c.partner_id IS NULL OR NOT EXISTS (SELECT 1 FROM res_partner p WHERE p.id = c.partner_id)
