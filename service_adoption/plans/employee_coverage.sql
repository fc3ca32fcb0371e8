-- Largest size whose contracts, with all larger ones, hold 70% of entitled employees.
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
),
best AS (
  SELECT max(employee_count) AS min_size FROM cum
  WHERE CAST(cumulative_employees AS DECIMAL(38, 1)) >= CAST(total AS DECIMAL(38, 1)) * 0.7
)
SELECT b.min_size, c.cumulative_contracts AS contracts, c.cumulative_employees AS employees
FROM best b LEFT JOIN cum c ON c.employee_count = b.min_size
