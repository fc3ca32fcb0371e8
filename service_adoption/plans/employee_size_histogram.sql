-- Contracts per size with totals from the largest size down.
WITH hist AS (
  SELECT authorised_employee_count AS employee_count, count(*) AS contracts
  FROM lr_contract WHERE authorised_employee_count IS NOT NULL GROUP BY 1
),
cum AS (
  SELECT employee_count, contracts,
         CAST(sum(contracts) OVER (ORDER BY employee_count DESC) AS BIGINT) AS cumulative_contracts,
         CAST(sum(CAST(employee_count AS BIGINT) * contracts) OVER (ORDER BY employee_count DESC) AS BIGINT)
           AS cumulative_employees,
         CAST(sum(CAST(employee_count AS BIGINT) * contracts) OVER () AS BIGINT) AS total
  FROM hist
)
SELECT employee_count, contracts, CAST(employee_count AS BIGINT) * contracts AS employees,
       cumulative_contracts, cumulative_employees
FROM cum
