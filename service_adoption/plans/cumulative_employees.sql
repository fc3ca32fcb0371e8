-- Running employee total from the largest contract down, first 4000 rows.
WITH running AS (
  SELECT authorised_employee_count AS n,
         CAST(sum(authorised_employee_count) OVER (ORDER BY authorised_employee_count DESC NULLS FIRST) AS BIGINT)
           AS cumulative_employees
  FROM lr_contract
),
kept AS (SELECT * FROM running ORDER BY n DESC NULLS FIRST LIMIT 4000)
SELECT cumulative_employees FROM kept ORDER BY cumulative_employees DESC NULLS FIRST
