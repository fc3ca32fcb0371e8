-- Employees of running contracts per consent month: current offer, and all offers.
SELECT CAST(date_trunc('month', bike_service_consent_date) AS DATE) AS month,
       CAST(sum(CASE WHEN bike_services_version = '2.0' THEN authorised_employee_count ELSE 0 END) AS BIGINT)
         AS eligible_employees_v2,
       CAST(sum(authorised_employee_count) AS BIGINT) AS eligible_employees_all
FROM lr_contract WHERE state_id IN (5, 7, 8, 12, 13, 14, 16) GROUP BY 1
