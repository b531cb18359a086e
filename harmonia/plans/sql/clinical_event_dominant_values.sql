-- Values filling at least 90% of their clinical_events column, NULL included.
WITH long AS (
  SELECT 'event_id' AS column_name, CAST(event_id AS VARCHAR) AS value FROM clinical_events
  UNION ALL
  SELECT 'parent_event_id' AS column_name, CAST(parent_event_id AS VARCHAR) AS value FROM clinical_events
  UNION ALL
  SELECT 'person_id' AS column_name, CAST(person_id AS VARCHAR) AS value FROM clinical_events
  UNION ALL
  SELECT 'encntr_id' AS column_name, CAST(encntr_id AS VARCHAR) AS value FROM clinical_events
  UNION ALL
  SELECT 'groupid' AS column_name, CAST(groupid AS VARCHAR) AS value FROM clinical_events
  UNION ALL
  SELECT 'client_ds_id' AS column_name, CAST(client_ds_id AS VARCHAR) AS value FROM clinical_events
  UNION ALL
  SELECT 'fileid' AS column_name, CAST(fileid AS VARCHAR) AS value FROM clinical_events
  UNION ALL
  SELECT 'event_cd' AS column_name, CAST(event_cd AS VARCHAR) AS value FROM clinical_events
  UNION ALL
  SELECT 'event_class' AS column_name, CAST(event_class AS VARCHAR) AS value FROM clinical_events
  UNION ALL
  SELECT 'result_val' AS column_name, CAST(result_val AS VARCHAR) AS value FROM clinical_events
  UNION ALL
  SELECT 'result_units' AS column_name, CAST(result_units AS VARCHAR) AS value FROM clinical_events
  UNION ALL
  SELECT 'normal_low' AS column_name, CAST(normal_low AS VARCHAR) AS value FROM clinical_events
  UNION ALL
  SELECT 'normal_high' AS column_name, CAST(normal_high AS VARCHAR) AS value FROM clinical_events
  UNION ALL
  SELECT 'normalcy_cd' AS column_name, CAST(normalcy_cd AS VARCHAR) AS value FROM clinical_events
  UNION ALL
  SELECT 'result_status' AS column_name, CAST(result_status AS VARCHAR) AS value FROM clinical_events
  UNION ALL
  SELECT 'event_end_dt_tm' AS column_name, CASE WHEN event_end_dt_tm IS NULL THEN NULL WHEN microsecond(event_end_dt_tm) % 1000000 = 0 THEN strftime(event_end_dt_tm, '%Y-%m-%d %H:%M:%S') ELSE strftime(event_end_dt_tm, '%Y-%m-%d %H:%M:%S') || '.' || lpad(CAST(microsecond(event_end_dt_tm) % 1000000 AS VARCHAR), 6, '0') END AS value FROM clinical_events
  UNION ALL
  SELECT 'valid_until_dt_tm' AS column_name, CASE WHEN valid_until_dt_tm IS NULL THEN NULL WHEN microsecond(valid_until_dt_tm) % 1000000 = 0 THEN strftime(valid_until_dt_tm, '%Y-%m-%d %H:%M:%S') ELSE strftime(valid_until_dt_tm, '%Y-%m-%d %H:%M:%S') || '.' || lpad(CAST(microsecond(valid_until_dt_tm) % 1000000 AS VARCHAR), 6, '0') END AS value FROM clinical_events
  UNION ALL
  SELECT 'updt_dt_tm' AS column_name, CASE WHEN updt_dt_tm IS NULL THEN NULL WHEN microsecond(updt_dt_tm) % 1000000 = 0 THEN strftime(updt_dt_tm, '%Y-%m-%d %H:%M:%S') ELSE strftime(updt_dt_tm, '%Y-%m-%d %H:%M:%S') || '.' || lpad(CAST(microsecond(updt_dt_tm) % 1000000 AS VARCHAR), 6, '0') END AS value FROM clinical_events
), total AS (SELECT count(*) AS t FROM clinical_events)
SELECT column_name, value, count(*) / (SELECT t FROM total) AS share FROM long GROUP BY ALL HAVING count(*) / (SELECT t FROM total) >= 0.9
