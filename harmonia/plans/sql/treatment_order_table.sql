WITH o AS (
  SELECT * FROM order_records WHERE record_type = 'ORDER' AND pat_id IS NOT NULL AND order_status_c IN ('5', '2', '3', '-1')
  QUALIFY row_number() OVER (PARTITION BY groupid, client_ds_id, pat_id, pat_enc_csn_id, proc_code, order_time
    ORDER BY update_date DESC NULLS LAST, order_id DESC NULLS LAST, fileid DESC NULLS LAST) = 1
), t AS (
  SELECT * FROM code_values WHERE code_set = 'TREATMENT'
  QUALIFY row_number() OVER (PARTITION BY groupid, code_value ORDER BY cui NULLS LAST, unit NULLS LAST) = 1
)
SELECT o.groupid, o.client_ds_id, pat_id AS patientid, pat_enc_csn_id AS encounterid, order_id, order_time AS order_date, proc_code AS localcode, t.cui, t.unit AS local_unit,
  authrzing_prov_id AS order_prov_id
FROM o JOIN t ON t.groupid = o.groupid AND t.code_value = o.proc_code
