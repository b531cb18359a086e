-- Canonical encounters keyed by master patient id with a mapped visit type.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY pat_enc_csn_id ORDER BY update_date DESC, fileid DESC) AS rn FROM visit_versions) WHERE rn = 1
), r AS (
  SELECT groupid, client_ds_id, column_name, trim(column_value) AS v FROM rule_lists WHERE upper(entity) = 'CLINICALENCOUNTER'
), enc AS (
  SELECT c.*, CASE WHEN CAST(hosp_admsn_time AS DATE) <> DATE '1900-01-01' THEN hosp_admsn_time END AS adm FROM cur c
  WHERE trim(c.appt_status_c) IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM r WHERE r.groupid = c.groupid AND r.client_ds_id = c.client_ds_id AND r.column_name = 'APPT_STATUS_C' AND r.v = trim(c.appt_status_c))
    AND (NOT EXISTS (SELECT 1 FROM r WHERE r.groupid = c.groupid AND r.client_ds_id = c.client_ds_id AND r.column_name = 'ENC_TYPE_C_INCLUDE')
         OR EXISTS (SELECT 1 FROM r WHERE r.groupid = c.groupid AND r.client_ds_id = c.client_ds_id AND r.column_name = 'ENC_TYPE_C_INCLUDE' AND r.v = trim(c.enc_type_c)))
), links AS (SELECT DISTINCT groupid, client_ds_id, patientid, grp_mpi FROM patient_xwalk),
vt AS (SELECT groupid, local_code, min(cui) AS cui FROM concept_map WHERE code_set = 'VISIT_TYPE' GROUP BY ALL)
SELECT e.groupid, l.grp_mpi, CAST(e.pat_enc_csn_id AS VARCHAR) AS encounterid, trim(e.department_id) AS facilityid, e.adm AS admittime,
  CASE WHEN CAST(e.hosp_disch_time AS DATE) = DATE '2100-12-31' OR strftime(e.hosp_disch_time, '%H:%M:%S.%f') = '23:59:00.000000'
            OR e.hosp_disch_time < e.adm THEN NULL ELSE e.hosp_disch_time END AS dischargetime,
  CASE WHEN trim(e.enc_type_c) IS NULL THEN 'CH999999'
       ELSE coalesce((SELECT cui FROM vt WHERE vt.groupid = e.groupid AND vt.local_code = trim(e.enc_type_c)),
                     (SELECT cui FROM vt WHERE vt.groupid IS NULL AND vt.local_code = trim(e.enc_type_c)), 'CH999990') END AS visittype_cui
FROM enc e JOIN links l ON l.groupid = e.groupid AND l.client_ds_id = e.client_ds_id AND l.patientid = e.pat_id
