-- Live leases and the share with a package, before and after the employer's consent.
SELECT contract_id, leases_before, booked_before,
       CASE WHEN leases_before > 0 THEN booked_before / leases_before END AS rate_before,
       leases_after, booked_after, CASE WHEN leases_after > 0 THEN booked_after / leases_after END AS rate_after
FROM (SELECT c.id AS contract_id,
             count(*) FILTER (NOT after) AS leases_before,
             count(*) FILTER (NOT after AND service_configuration_id IS NOT NULL) AS booked_before,
             count(*) FILTER (after) AS leases_after,
             count(*) FILTER (after AND service_configuration_id IS NOT NULL) AS booked_after
      FROM lr_contract c
      JOIN (SELECT *, create_date AS created FROM lr_contract_leasing
            WHERE state IN ('active', 'ending') AND elv_change_type_id IS NULL) l ON l.contract_id = c.id,
      LATERAL (SELECT created > CAST(c.bike_service_consent_date AS TIMESTAMP) AS after)
      WHERE c.lrv_sign_date < DATE '2025-06-25' AND c.bike_services_version = '2.0'
        AND c.bike_service_consent_date IS NOT NULL
      GROUP BY 1)
