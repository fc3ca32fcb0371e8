-- V2 leases and their package-booking share per employer-size band.
WITH v2 AS (
  SELECT l.contract_id, l.service_configuration_id, c.authorised_employee_count AS size
  FROM lr_contract_leasing l JOIN lr_contract c ON l.contract_id = c.id
  WHERE c.bike_services_version = '2.0' AND l.state IN ('active', 'ending') AND l.elv_change_type_id IS NULL
    AND l.create_date > CAST(COALESCE(c.bike_service_consent_date, DATE '2025-06-25') AS TIMESTAMP)
),
banded AS (
  SELECT *, CASE WHEN size IS NULL THEN 'unknown' WHEN size < 10 THEN '0-9' WHEN size < 100 THEN '10-99'
                 WHEN size < 1000 THEN '100-999' WHEN size < 10000 THEN '1000-9999' ELSE '10000+' END
              AS size_band
  FROM v2
)
SELECT size_band, count(DISTINCT contract_id) AS contracts, count(*) AS leases,
       count(*) FILTER (WHERE service_configuration_id IS NOT NULL) AS with_package,
       CASE WHEN count(*) <> 0 THEN CAST(count(*) FILTER (WHERE service_configuration_id IS NOT NULL) AS DOUBLE)
                                    / count(*) END AS rate
FROM banded GROUP BY 1
