-- Sensitive discharge statuses recoded to 00 on the canonical encounters.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY pat_enc_csn_id ORDER BY update_date DESC, fileid DESC) AS rn FROM visit_versions) WHERE rn = 1
), r AS (
  SELECT groupid, client_ds_id, column_name, trim(column_value) AS v FROM rule_lists WHERE upper(entity) = 'CLINICALENCOUNTER'
), kept AS (
  SELECT c.* FROM cur c
  WHERE trim(c.appt_status_c) IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM r WHERE r.groupid = c.groupid AND r.client_ds_id = c.client_ds_id AND r.column_name = 'APPT_STATUS_C' AND r.v = trim(c.appt_status_c))
    AND (NOT EXISTS (SELECT 1 FROM r WHERE r.groupid = c.groupid AND r.client_ds_id = c.client_ds_id AND r.column_name = 'ENC_TYPE_C_INCLUDE')
         OR EXISTS (SELECT 1 FROM r WHERE r.groupid = c.groupid AND r.client_ds_id = c.client_ds_id AND r.column_name = 'ENC_TYPE_C_INCLUDE' AND r.v = trim(c.enc_type_c)))
)
SELECT CAST(pat_enc_csn_id AS VARCHAR) AS encounterid, groupid,
  CASE WHEN trim(disch_disp_c) IS NULL OR trim(disch_disp_c) = '' THEN NULL
       WHEN trim(disch_disp_c) IN ('20','21','22','23','24','25','26','27','28','29','40','41','42') THEN '00'
       ELSE trim(disch_disp_c) END AS discharge_status
FROM kept
