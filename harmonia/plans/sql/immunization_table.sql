WITH cur AS (
  SELECT * FROM patient_records WHERE record_type = 'IMMUNIZATION' QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY update_date DESC NULLS LAST, fileid DESC NULLS LAST) = 1
), given AS (
  SELECT *, coalesce(immunization_time, CAST(immune_date AS TIMESTAMP)) AS given_at FROM cur
  WHERE pat_id IS NOT NULL AND immunzatn_id IS NOT NULL AND coalesce(immnztn_status_c, '') NOT IN ('2', '3') AND coalesce(defer_reason_c, '-1') = '-1'
)
SELECT groupid, client_ds_id, pat_id AS patientid, pat_enc_csn_id AS encounterid, given_at AS admindate, entry_date AS documenteddate,
  immunzatn_id AS localimmunizationcd, name AS localimmunizationdesc, nullif(route_c, '-1') AS localroute,
  CASE WHEN coalesce(external_admin_c, '-1') <> '-1' THEN 'Y' END AS localpatreportedflg
FROM given WHERE given_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY groupid, client_ds_id, pat_id, pat_enc_csn_id, immunzatn_id, given_at ORDER BY update_date DESC NULLS LAST, record_id DESC) = 1
