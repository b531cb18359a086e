WITH p AS (
  SELECT * FROM code_values WHERE code_set = 'PROVIDER'
  QUALIFY row_number() OVER (PARTITION BY groupid, client_ds_id, code_value ORDER BY update_date DESC NULLS LAST, fileid DESC NULLS LAST, code_id DESC) = 1
)
SELECT groupid, client_ds_id, code_value AS localproviderid, n::INT AS slot,
  CASE n WHEN 1 THEN credential_1 WHEN 2 THEN credential_2 END AS credential, CASE n WHEN 1 THEN specialty_1 WHEN 2 THEN specialty_2 ELSE specialty_3 END AS localspecialty
FROM p, range(1, 4) t(n) WHERE code_value NOT IN ('-1', '*')
