-- One synthetic encounter per billing account whose unreversed charges carry no encounter id.
WITH rev AS (SELECT DISTINCT orig_rev_tx_id AS tx_id FROM charge_lines WHERE orig_rev_tx_id IS NOT NULL),
c AS (
  SELECT * FROM charge_lines WHERE orig_rev_tx_id IS NULL AND tx_id NOT IN (SELECT tx_id FROM rev)
    AND pat_enc_csn_id IS NULL AND hsp_account_id IS NOT NULL
    AND hsp_account_id NOT IN (SELECT hsp_account_id FROM visit_versions WHERE hsp_account_id IS NOT NULL)
)
SELECT groupid, client_ds_id, 'pb.' || CAST(hsp_account_id AS VARCHAR) AS encounterid,
  arg_min(pat_id, (service_date IS NULL, service_date, tx_id)) AS patientid,
  CAST(arg_min(service_date, (service_date IS NULL, service_date, tx_id)) AS TIMESTAMP) AS admittime,
  count(DISTINCT tx_id) AS charge_count
FROM c GROUP BY groupid, client_ds_id, hsp_account_id
