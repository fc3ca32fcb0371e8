-- Key values held by two or more rows, with the number of distinct rows among them.
  SELECT 'res_partner' AS table_name, k.key_value, k.occurrences, (SELECT count(*) FROM (SELECT DISTINCT * FROM res_partner t WHERE t.id IS NOT DISTINCT FROM k.key_value)) AS distinct_rows
  FROM (SELECT id AS key_value, count(*) AS occurrences FROM res_partner GROUP BY 1 HAVING count(*) >= 2) k
  UNION ALL
  SELECT 'lr_contract' AS table_name, k.key_value, k.occurrences, (SELECT count(*) FROM (SELECT DISTINCT * FROM lr_contract t WHERE t.id IS NOT DISTINCT FROM k.key_value)) AS distinct_rows
  FROM (SELECT id AS key_value, count(*) AS occurrences FROM lr_contract GROUP BY 1 HAVING count(*) >= 2) k
  UNION ALL
  SELECT 'lr_contract_leasing' AS table_name, k.key_value, k.occurrences, (SELECT count(*) FROM (SELECT DISTINCT * FROM lr_contract_leasing t WHERE t.id IS NOT DISTINCT FROM k.key_value)) AS distinct_rows
  FROM (SELECT id AS key_value, count(*) AS occurrences FROM lr_contract_leasing GROUP BY 1 HAVING count(*) >= 2) k
  UNION ALL
  SELECT 'bike_service_configuration' AS table_name, k.key_value, k.occurrences, (SELECT count(*) FROM (SELECT DISTINCT * FROM bike_service_configuration t WHERE t.id IS NOT DISTINCT FROM k.key_value)) AS distinct_rows
  FROM (SELECT id AS key_value, count(*) AS occurrences FROM bike_service_configuration GROUP BY 1 HAVING count(*) >= 2) k
  UNION ALL
  SELECT 'elv_change_type' AS table_name, k.key_value, k.occurrences, (SELECT count(*) FROM (SELECT DISTINCT * FROM elv_change_type t WHERE t.id IS NOT DISTINCT FROM k.key_value)) AS distinct_rows
  FROM (SELECT id AS key_value, count(*) AS occurrences FROM elv_change_type GROUP BY 1 HAVING count(*) >= 2) k
  UNION ALL
  SELECT 'contract_changes' AS table_name, k.key_value, k.occurrences, (SELECT count(*) FROM (SELECT DISTINCT * FROM contract_changes t WHERE t.change_seq IS NOT DISTINCT FROM k.key_value)) AS distinct_rows
  FROM (SELECT change_seq AS key_value, count(*) AS occurrences FROM contract_changes GROUP BY 1 HAVING count(*) >= 2) k
  UNION ALL
  SELECT 'leasing_events' AS table_name, k.key_value, k.occurrences, (SELECT count(*) FROM (SELECT DISTINCT * FROM leasing_events t WHERE t.event_id IS NOT DISTINCT FROM k.key_value)) AS distinct_rows
  FROM (SELECT event_id AS key_value, count(*) AS occurrences FROM leasing_events GROUP BY 1 HAVING count(*) >= 2) k
