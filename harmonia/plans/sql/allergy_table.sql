WITH cur AS (
  SELECT * FROM patient_records WHERE record_type = 'ALLERGY' QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY update_date DESC NULLS LAST, fileid DESC NULLS LAST) = 1
), listed AS (
  SELECT *, allergen_id AS code, coalesce(date_noted, CAST(entered_time AS DATE)) AS onset, coalesce(allergen_type_c, 'Unknown') AS kind, status_c AS status
  FROM cur WHERE record_source = 'LIST' AND status_c <> '2'
  UNION ALL
  SELECT *, left(description, 100), CAST(update_date AS DATE), alert_type_c, NULL FROM cur WHERE record_source = 'ALERT' AND alert_type_c = '2'
)
SELECT groupid, client_ds_id, record_source AS datasrc, pat_id AS patientid, pat_enc_csn_id AS encounterid, onset AS onsetdate,
  code AS localallergencd, description AS localallergendesc, kind AS localallergentype, status AS localstatus
FROM listed WHERE pat_id IS NOT NULL AND code IS NOT NULL AND onset IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY groupid, client_ds_id, record_source, pat_id, code, pat_enc_csn_id, onset ORDER BY update_date DESC NULLS LAST, record_id DESC) = 1
