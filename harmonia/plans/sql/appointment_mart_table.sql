-- Completed appointments keyed by master patient id.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY pat_enc_csn_id ORDER BY update_date DESC, fileid DESC) AS rn FROM visit_versions) WHERE rn = 1
), appt AS (
  SELECT * FROM cur c WHERE EXISTS (SELECT 1 FROM rule_lists r WHERE upper(r.entity) = 'APPOINTMENT' AND r.column_name = 'APPT_STATUS_C_INCLUDE'
    AND r.groupid = c.groupid AND r.client_ds_id = c.client_ds_id AND trim(r.column_value) = trim(c.appt_status_c))
), links AS (SELECT DISTINCT groupid, client_ds_id, patientid, grp_mpi FROM patient_xwalk)
SELECT a.groupid, l.grp_mpi, CAST(a.pat_enc_csn_id AS VARCHAR) AS appointmentid, coalesce(a.checkin_time, CAST(a.contact_date AS TIMESTAMP)) AS appointmentdate,
  a.department_id AS locationid, trim(a.visit_prov_id) AS providerid
FROM appt a JOIN links l ON l.groupid = a.groupid AND l.client_ds_id = a.client_ds_id AND l.patientid = a.pat_id
