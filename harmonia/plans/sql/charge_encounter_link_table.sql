-- Each charge's encounter: its own id, else the smallest encounter of its billing account, else a synthetic id.
WITH tx AS (SELECT DISTINCT tx_id, groupid, pat_enc_csn_id, hsp_account_id FROM charge_lines),
acct AS (SELECT groupid, hsp_account_id, min(pat_enc_csn_id) AS csn FROM visit_versions WHERE hsp_account_id IS NOT NULL GROUP BY ALL)
SELECT t.tx_id, t.groupid,
  CASE WHEN t.pat_enc_csn_id IS NOT NULL THEN CAST(t.pat_enc_csn_id AS VARCHAR)
       WHEN a.csn IS NOT NULL THEN CAST(a.csn AS VARCHAR)
       WHEN t.hsp_account_id IS NOT NULL THEN 'a.' || CAST(t.hsp_account_id AS VARCHAR) END AS encounterid,
  CASE WHEN t.pat_enc_csn_id IS NOT NULL THEN 'CSN' WHEN a.csn IS NOT NULL THEN 'ACCOUNT'
       WHEN t.hsp_account_id IS NOT NULL THEN 'SYNTHETIC' END AS link
FROM tx t LEFT JOIN acct a ON a.groupid = t.groupid AND a.hsp_account_id = t.hsp_account_id
