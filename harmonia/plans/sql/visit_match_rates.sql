-- Share of the current visit load's distinct values, and distinct rows, present in the earlier load.
WITH b AS (
  SELECT 'pat_enc_csn_id' AS column_name, CAST(pat_enc_csn_id AS VARCHAR) AS value FROM visit_versions WHERE fileid < 202500
  UNION ALL
  SELECT 'pat_id' AS column_name, CAST(pat_id AS VARCHAR) AS value FROM visit_versions WHERE fileid < 202500
  UNION ALL
  SELECT 'groupid' AS column_name, CAST(groupid AS VARCHAR) AS value FROM visit_versions WHERE fileid < 202500
  UNION ALL
  SELECT 'client_ds_id' AS column_name, CAST(client_ds_id AS VARCHAR) AS value FROM visit_versions WHERE fileid < 202500
  UNION ALL
  SELECT 'fileid' AS column_name, CAST(fileid AS VARCHAR) AS value FROM visit_versions WHERE fileid < 202500
  UNION ALL
  SELECT 'update_date' AS column_name, CASE WHEN update_date IS NULL THEN NULL WHEN microsecond(update_date) % 1000000 = 0 THEN strftime(update_date, '%Y-%m-%d %H:%M:%S') ELSE strftime(update_date, '%Y-%m-%d %H:%M:%S') || '.' || lpad(CAST(microsecond(update_date) % 1000000 AS VARCHAR), 6, '0') END AS value FROM visit_versions WHERE fileid < 202500
  UNION ALL
  SELECT 'contact_date' AS column_name, strftime(contact_date, '%Y-%m-%d') AS value FROM visit_versions WHERE fileid < 202500
  UNION ALL
  SELECT 'appt_status_c' AS column_name, CAST(appt_status_c AS VARCHAR) AS value FROM visit_versions WHERE fileid < 202500
  UNION ALL
  SELECT 'enc_type_c' AS column_name, CAST(enc_type_c AS VARCHAR) AS value FROM visit_versions WHERE fileid < 202500
  UNION ALL
  SELECT 'department_id' AS column_name, CAST(department_id AS VARCHAR) AS value FROM visit_versions WHERE fileid < 202500
  UNION ALL
  SELECT 'visit_prov_id' AS column_name, CAST(visit_prov_id AS VARCHAR) AS value FROM visit_versions WHERE fileid < 202500
  UNION ALL
  SELECT 'hsp_account_id' AS column_name, CAST(hsp_account_id AS VARCHAR) AS value FROM visit_versions WHERE fileid < 202500
  UNION ALL
  SELECT 'checkin_time' AS column_name, CASE WHEN checkin_time IS NULL THEN NULL WHEN microsecond(checkin_time) % 1000000 = 0 THEN strftime(checkin_time, '%Y-%m-%d %H:%M:%S') ELSE strftime(checkin_time, '%Y-%m-%d %H:%M:%S') || '.' || lpad(CAST(microsecond(checkin_time) % 1000000 AS VARCHAR), 6, '0') END AS value FROM visit_versions WHERE fileid < 202500
  UNION ALL
  SELECT 'hosp_admsn_time' AS column_name, CASE WHEN hosp_admsn_time IS NULL THEN NULL WHEN microsecond(hosp_admsn_time) % 1000000 = 0 THEN strftime(hosp_admsn_time, '%Y-%m-%d %H:%M:%S') ELSE strftime(hosp_admsn_time, '%Y-%m-%d %H:%M:%S') || '.' || lpad(CAST(microsecond(hosp_admsn_time) % 1000000 AS VARCHAR), 6, '0') END AS value FROM visit_versions WHERE fileid < 202500
  UNION ALL
  SELECT 'hosp_disch_time' AS column_name, CASE WHEN hosp_disch_time IS NULL THEN NULL WHEN microsecond(hosp_disch_time) % 1000000 = 0 THEN strftime(hosp_disch_time, '%Y-%m-%d %H:%M:%S') ELSE strftime(hosp_disch_time, '%Y-%m-%d %H:%M:%S') || '.' || lpad(CAST(microsecond(hosp_disch_time) % 1000000 AS VARCHAR), 6, '0') END AS value FROM visit_versions WHERE fileid < 202500
  UNION ALL
  SELECT 'adt_pat_class_c' AS column_name, CAST(adt_pat_class_c AS VARCHAR) AS value FROM visit_versions WHERE fileid < 202500
  UNION ALL
  SELECT 'disch_disp_c' AS column_name, CAST(disch_disp_c AS VARCHAR) AS value FROM visit_versions WHERE fileid < 202500
  UNION ALL
  SELECT 'drg_code' AS column_name, CAST(drg_code AS VARCHAR) AS value FROM visit_versions WHERE fileid < 202500
  UNION ALL
  SELECT 'drg_type' AS column_name, CAST(drg_type AS VARCHAR) AS value FROM visit_versions WHERE fileid < 202500
  UNION ALL
  SELECT 'drg_priority' AS column_name, CAST(drg_priority AS VARCHAR) AS value FROM visit_versions WHERE fileid < 202500
  UNION ALL
  SELECT 'fin_class_c' AS column_name, CAST(fin_class_c AS VARCHAR) AS value FROM visit_versions WHERE fileid < 202500
  UNION ALL
  SELECT 'enc_closed_yn' AS column_name, CAST(enc_closed_yn AS VARCHAR) AS value FROM visit_versions WHERE fileid < 202500
), n AS (
  SELECT 'pat_enc_csn_id' AS column_name, CAST(pat_enc_csn_id AS VARCHAR) AS value FROM visit_versions
  UNION ALL
  SELECT 'pat_id' AS column_name, CAST(pat_id AS VARCHAR) AS value FROM visit_versions
  UNION ALL
  SELECT 'groupid' AS column_name, CAST(groupid AS VARCHAR) AS value FROM visit_versions
  UNION ALL
  SELECT 'client_ds_id' AS column_name, CAST(client_ds_id AS VARCHAR) AS value FROM visit_versions
  UNION ALL
  SELECT 'fileid' AS column_name, CAST(fileid AS VARCHAR) AS value FROM visit_versions
  UNION ALL
  SELECT 'update_date' AS column_name, CASE WHEN update_date IS NULL THEN NULL WHEN microsecond(update_date) % 1000000 = 0 THEN strftime(update_date, '%Y-%m-%d %H:%M:%S') ELSE strftime(update_date, '%Y-%m-%d %H:%M:%S') || '.' || lpad(CAST(microsecond(update_date) % 1000000 AS VARCHAR), 6, '0') END AS value FROM visit_versions
  UNION ALL
  SELECT 'contact_date' AS column_name, strftime(contact_date, '%Y-%m-%d') AS value FROM visit_versions
  UNION ALL
  SELECT 'appt_status_c' AS column_name, CAST(appt_status_c AS VARCHAR) AS value FROM visit_versions
  UNION ALL
  SELECT 'enc_type_c' AS column_name, CAST(enc_type_c AS VARCHAR) AS value FROM visit_versions
  UNION ALL
  SELECT 'department_id' AS column_name, CAST(department_id AS VARCHAR) AS value FROM visit_versions
  UNION ALL
  SELECT 'visit_prov_id' AS column_name, CAST(visit_prov_id AS VARCHAR) AS value FROM visit_versions
  UNION ALL
  SELECT 'hsp_account_id' AS column_name, CAST(hsp_account_id AS VARCHAR) AS value FROM visit_versions
  UNION ALL
  SELECT 'checkin_time' AS column_name, CASE WHEN checkin_time IS NULL THEN NULL WHEN microsecond(checkin_time) % 1000000 = 0 THEN strftime(checkin_time, '%Y-%m-%d %H:%M:%S') ELSE strftime(checkin_time, '%Y-%m-%d %H:%M:%S') || '.' || lpad(CAST(microsecond(checkin_time) % 1000000 AS VARCHAR), 6, '0') END AS value FROM visit_versions
  UNION ALL
  SELECT 'hosp_admsn_time' AS column_name, CASE WHEN hosp_admsn_time IS NULL THEN NULL WHEN microsecond(hosp_admsn_time) % 1000000 = 0 THEN strftime(hosp_admsn_time, '%Y-%m-%d %H:%M:%S') ELSE strftime(hosp_admsn_time, '%Y-%m-%d %H:%M:%S') || '.' || lpad(CAST(microsecond(hosp_admsn_time) % 1000000 AS VARCHAR), 6, '0') END AS value FROM visit_versions
  UNION ALL
  SELECT 'hosp_disch_time' AS column_name, CASE WHEN hosp_disch_time IS NULL THEN NULL WHEN microsecond(hosp_disch_time) % 1000000 = 0 THEN strftime(hosp_disch_time, '%Y-%m-%d %H:%M:%S') ELSE strftime(hosp_disch_time, '%Y-%m-%d %H:%M:%S') || '.' || lpad(CAST(microsecond(hosp_disch_time) % 1000000 AS VARCHAR), 6, '0') END AS value FROM visit_versions
  UNION ALL
  SELECT 'adt_pat_class_c' AS column_name, CAST(adt_pat_class_c AS VARCHAR) AS value FROM visit_versions
  UNION ALL
  SELECT 'disch_disp_c' AS column_name, CAST(disch_disp_c AS VARCHAR) AS value FROM visit_versions
  UNION ALL
  SELECT 'drg_code' AS column_name, CAST(drg_code AS VARCHAR) AS value FROM visit_versions
  UNION ALL
  SELECT 'drg_type' AS column_name, CAST(drg_type AS VARCHAR) AS value FROM visit_versions
  UNION ALL
  SELECT 'drg_priority' AS column_name, CAST(drg_priority AS VARCHAR) AS value FROM visit_versions
  UNION ALL
  SELECT 'fin_class_c' AS column_name, CAST(fin_class_c AS VARCHAR) AS value FROM visit_versions
  UNION ALL
  SELECT 'enc_closed_yn' AS column_name, CAST(enc_closed_yn AS VARCHAR) AS value FROM visit_versions
), counts AS (
  SELECT column_name, value, count(*) FILTER (WHERE side = 0) AS baseline_count, count(*) FILTER (WHERE side = 1) AS new_count
  FROM (SELECT *, 0 AS side FROM b UNION ALL SELECT *, 1 AS side FROM n) GROUP BY ALL
)
SELECT column_name, count(*) FILTER (WHERE baseline_count > 0) / count(*) AS match_rate
FROM counts WHERE value IS NOT NULL AND new_count > 0 GROUP BY 1
UNION ALL
SELECT '*row*', count(*) FILTER (WHERE in_base) / count(*) FROM (
  SELECT DISTINCT v.*, fileid < 202500 AS in_base FROM visit_versions v
)
