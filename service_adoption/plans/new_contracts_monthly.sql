-- New running current-offer contracts and their employees per signing month.
SELECT CAST(date_trunc('month', c.lrv_sign_date) AS DATE) AS month, count(*) AS new_contracts,
       CAST(sum(c.authorised_employee_count) AS BIGINT) AS new_employees
FROM lr_contract c
WHERE c.bike_services_version = '2.0' AND c.state_id IN (5, 7, 8, 12, 13, 14, 16) AND c.lrv_sign_date >= DATE '2025-06-25'
GROUP BY 1
