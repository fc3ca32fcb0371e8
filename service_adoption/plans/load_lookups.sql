-- Rows read, kept and quarantined per lookup table.
  SELECT 'res_partner' AS table_name, count(*) AS rows_in,
         count(*) FILTER (WHERE id IS NOT NULL AND n = 1) AS rows_kept,
         count(*) FILTER (WHERE id IS NULL OR n > 1) AS rows_quarantined
  FROM (SELECT id, count(*) OVER (PARTITION BY id) AS n FROM res_partner)
  UNION ALL
  SELECT 'bike_service_configuration' AS table_name, count(*) AS rows_in,
         count(*) FILTER (WHERE id IS NOT NULL AND n = 1) AS rows_kept,
         count(*) FILTER (WHERE id IS NULL OR n > 1) AS rows_quarantined
  FROM (SELECT id, count(*) OVER (PARTITION BY id) AS n FROM bike_service_configuration)
  UNION ALL
  SELECT 'elv_change_type' AS table_name, count(*) AS rows_in,
         count(*) FILTER (WHERE id IS NOT NULL AND n = 1) AS rows_kept,
         count(*) FILTER (WHERE id IS NULL OR n > 1) AS rows_quarantined
  FROM (SELECT id, count(*) OVER (PARTITION BY id) AS n FROM elv_change_type)
