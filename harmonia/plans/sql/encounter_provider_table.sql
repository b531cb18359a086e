-- Visit providers of current encounter versions and billing providers of unreversed charges.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY pat_enc_csn_id ORDER BY update_date DESC, fileid DESC) AS rn FROM visit_versions) WHERE rn = 1
), rev AS (SELECT DISTINCT orig_rev_tx_id AS tx_id FROM charge_lines WHERE orig_rev_tx_id IS NOT NULL),
rows AS (
  SELECT groupid, client_ds_id, pat_enc_csn_id, pat_id, trim(visit_prov_id) AS providerid, 'VISIT' AS providerrole FROM cur
  UNION ALL
  SELECT groupid, client_ds_id, pat_enc_csn_id, pat_id, trim(billing_prov_id), 'BILLING' FROM charge_lines
  WHERE pat_enc_csn_id IS NOT NULL AND orig_rev_tx_id IS NULL AND tx_id NOT IN (SELECT tx_id FROM rev)
), g AS (
  SELECT groupid, client_ds_id, pat_enc_csn_id, providerid, providerrole, min(pat_id) AS patientid
  FROM rows WHERE providerid IS NOT NULL AND providerid <> '' GROUP BY ALL
)
SELECT g.groupid, g.client_ds_id, g.pat_enc_csn_id AS encounterid, g.patientid, g.providerid, g.providerrole,
  least(c.checkin_time, c.hosp_admsn_time, CAST(c.contact_date AS TIMESTAMP)) AS encountertime
FROM g LEFT JOIN cur c ON c.pat_enc_csn_id = g.pat_enc_csn_id
