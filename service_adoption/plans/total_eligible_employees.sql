-- Entitled employees over all contracts.
SELECT CAST(sum(authorised_employee_count) AS BIGINT) AS employees FROM lr_contract
