-- Running total of eligible employees over consent months.
WITH monthly AS (
  SELECT CAST(date_trunc('month', c.bike_service_consent_date) AS DATE) AS month,
         CAST(sum(c.authorised_employee_count) AS BIGINT) AS eligible_employees
  FROM lr_contract c WHERE c.bike_services_version = '2.0' AND c.state_id IN (5, 7, 8, 12, 13, 14, 16) GROUP BY 1
)
SELECT month, eligible_employees,
       CAST(sum(COALESCE(eligible_employees, 0)) OVER (ORDER BY month) AS BIGINT) AS cumulative_eligible
FROM monthly WHERE month IS NOT NULL ORDER BY month
