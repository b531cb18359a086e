-- Distinct billed procedures from charge lines that were not reversed.
WITH rev AS (SELECT DISTINCT orig_rev_tx_id AS tx_id FROM charge_lines WHERE orig_rev_tx_id IS NOT NULL)
SELECT DISTINCT groupid, client_ds_id, pat_id AS patientid, CAST(pat_enc_csn_id AS VARCHAR) AS encounterid, service_date AS proceduredate,
  upper(trim(proc_code)) AS localcode, upper(trim(code_type)) AS localcodetype
FROM charge_lines
WHERE orig_rev_tx_id IS NULL AND tx_id NOT IN (SELECT tx_id FROM rev) AND upper(trim(proc_code)) <> ''
