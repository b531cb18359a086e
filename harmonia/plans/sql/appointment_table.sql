-- Appointments whose current version is completed (the status filter follows the version choice).
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY pat_enc_csn_id ORDER BY update_date DESC, fileid DESC) AS rn FROM visit_versions) WHERE rn = 1
)
SELECT groupid, client_ds_id, CAST(pat_enc_csn_id AS VARCHAR) AS appointmentid, pat_id AS patientid,
  coalesce(checkin_time, CAST(contact_date AS TIMESTAMP)) AS appointmentdate, department_id AS locationid, trim(visit_prov_id) AS providerid
FROM cur c
WHERE EXISTS (SELECT 1 FROM rule_lists r WHERE upper(r.entity) = 'APPOINTMENT' AND r.column_name = 'APPT_STATUS_C_INCLUDE'
              AND r.groupid = c.groupid AND r.client_ds_id = c.client_ds_id AND trim(r.column_value) = trim(c.appt_status_c))
