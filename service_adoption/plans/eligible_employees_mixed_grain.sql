-- eligible_employees_monthly bucketed by ISO week inside September 2025.
SELECT CAST(CASE WHEN date_trunc('month', c.bike_service_consent_date) = DATE '2025-09-01'
                 THEN date_trunc('week', c.bike_service_consent_date)
                 ELSE date_trunc('month', c.bike_service_consent_date) END AS DATE) AS month,
       CAST(sum(c.authorised_employee_count) AS BIGINT) AS eligible_employees
FROM lr_contract c WHERE c.bike_services_version = '2.0' AND c.state_id IN (5, 7, 8, 12, 13, 14, 16) GROUP BY 1
