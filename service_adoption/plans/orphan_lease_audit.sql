-- Leases whose contract reference is missing or unknown.
SELECT l.id AS lease_id, l.name, l.contract_id, l.create_date, l.state,
       CASE WHEN l.contract_id IS NULL THEN 'no_contract_id' ELSE 'unknown_contract' END AS reason
FROM lr_contract_leasing l
WHERE l.contract_id IS NULL OR NOT EXISTS (SELECT 1 FROM lr_contract c WHERE c.id = l.contract_id)
