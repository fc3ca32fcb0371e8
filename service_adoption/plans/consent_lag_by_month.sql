-- Days from signing to consent of migrated contracts, per consent month.
SELECT CAST(date_trunc('month', bike_service_consent_date) AS DATE) AS month, count(*) AS contracts,
       min(lag) AS min_days, quantile_disc(lag, 0.5) AS median_days, quantile_disc(lag, 0.9) AS p90_days,
       max(lag) AS max_days, avg(lag) AS mean_days
FROM (SELECT *, bike_service_consent_date - lrv_sign_date AS lag FROM lr_contract
      WHERE lrv_sign_date < DATE '2025-06-25' AND bike_services_version = '2.0'
        AND bike_service_consent_date IS NOT NULL)
GROUP BY 1
