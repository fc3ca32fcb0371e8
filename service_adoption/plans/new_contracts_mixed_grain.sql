-- new_contracts_monthly bucketed by ISO week inside September 2025.
SELECT CAST(CASE WHEN date_trunc('month', c.lrv_sign_date) = DATE '2025-09-01'
                 THEN date_trunc('week', c.lrv_sign_date)
                 ELSE date_trunc('month', c.lrv_sign_date) END AS DATE) AS month,
       count(*) AS new_contracts, CAST(sum(c.authorised_employee_count) AS BIGINT) AS new_employees
FROM lr_contract c
WHERE c.bike_services_version = '2.0' AND c.state_id IN (5, 7, 8, 12, 13, 14, 16) AND c.lrv_sign_date >= DATE '2025-06-25'
GROUP BY 1
