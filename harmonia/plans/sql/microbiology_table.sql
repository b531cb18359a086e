WITH o AS (
  SELECT * FROM order_records WHERE record_type = 'ORDER' AND order_type_c = '3'
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY update_date DESC NULLS LAST, fileid DESC NULLS LAST) = 1
), r AS (
  SELECT * FROM order_records WHERE record_type = 'CULTURE' AND result_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id, line ORDER BY update_date DESC NULLS LAST, fileid DESC NULLS LAST) = 1
)
SELECT coalesce(r.groupid, o.groupid) AS groupid, coalesce(r.client_ds_id, o.client_ds_id) AS client_ds_id,
  coalesce(nullif(r.pat_id, '-1'), nullif(o.pat_id, '-1')) AS patientid, coalesce(r.pat_enc_csn_id, o.pat_enc_csn_id) AS encounterid,
  coalesce(r.order_id, o.order_id) AS order_proc_id, r.line,
  coalesce(o.specimen_taken_time, o.specimen_recv_time, o.order_time, CAST(o.ordering_date AS TIMESTAMP)) AS mborder_date, nullif(o.proc_code, '-1') AS localordercode,
  coalesce((SELECT min(description) FROM code_values v WHERE v.code_set = 'SPECIMEN_SOURCE' AND v.groupid IS NULL AND v.code_value = nullif(o.specimen_source_c, '-1')), (SELECT min(description) FROM code_values v WHERE v.code_set = 'SPECIMEN_TYPE' AND v.groupid IS NULL AND v.code_value = nullif(o.specimen_type_c, '-1'))) AS specimen,
  r.result_date, nullif(r.organism_id, '-1') AS organism_id, (SELECT min(description) FROM code_values v WHERE v.code_set = 'ORGANISM' AND v.groupid IS NULL AND v.code_value = nullif(r.organism_id, '-1')) AS organism,
  nullif(r.antibiotic_c, '-1') AS antibiotic_c, (SELECT min(description) FROM code_values v WHERE v.code_set = 'ANTIBIOTIC' AND v.groupid IS NULL AND v.code_value = nullif(r.antibiotic_c, '-1')) AS antibiotic,
  (SELECT min(description) FROM code_values v WHERE v.code_set = 'SUSCEPT' AND v.groupid IS NULL AND v.code_value = nullif(r.suscept_c, '-1')) AS sensitivity, r.sensitivity_value, (SELECT min(description) FROM code_values v WHERE v.code_set = 'LAB_STATUS' AND v.groupid IS NULL AND v.code_value = nullif(r.lab_status_c, '-1')) AS resultstatus
FROM r FULL JOIN o ON o.order_id = r.order_id
WHERE coalesce(nullif(r.pat_id, '-1'), nullif(o.pat_id, '-1')) IS NOT NULL
