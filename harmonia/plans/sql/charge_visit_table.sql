WITH v AS (
  SELECT * FROM visit_versions QUALIFY row_number() OVER (PARTITION BY pat_enc_csn_id ORDER BY update_date DESC, fileid DESC) = 1
), c AS (SELECT row_number() OVER () AS n, * FROM charge_lines)
SELECT c.groupid, c.tx_id, c.service_date, c.tx_amount, v.pat_enc_csn_id AS encounterid, v.contact_date, trim(v.department_id) AS facilityid,
  CASE WHEN v.pat_enc_csn_id = c.pat_enc_csn_id THEN 'ENCOUNTER' WHEN v.pat_enc_csn_id IS NOT NULL THEN 'ACCOUNT' END AS matched_by
FROM c LEFT JOIN v ON v.groupid = c.groupid AND (v.pat_enc_csn_id = c.pat_enc_csn_id OR v.hsp_account_id = c.hsp_account_id)
