WITH p AS (
  SELECT * FROM code_values WHERE code_set = 'PROVIDER'
  QUALIFY row_number() OVER (PARTITION BY groupid, client_ds_id, code_value ORDER BY update_date DESC NULLS LAST, fileid DESC NULLS LAST, code_id DESC) = 1
)
SELECT groupid, client_ds_id, code_value AS localproviderid, name_last AS last_name, name_first AS first_name, npi,
  CASE WHEN credential_1 IS NULL THEN credential_2 WHEN credential_2 IS NULL THEN credential_1 ELSE credential_1 || ' ' || credential_2 END AS credentials,
  email AS emailaddress, coalesce(specialty_1, specialty_2, specialty_3) AS localprimaryspecialty,
  (SELECT min(description) FROM code_values v WHERE v.code_set = 'SPECIALTY' AND v.groupid IS NULL AND v.code_value = coalesce(p.specialty_1, p.specialty_2, p.specialty_3)) AS specialtyname
FROM p WHERE coalesce(code_value, '') NOT IN ('-1', '*')
