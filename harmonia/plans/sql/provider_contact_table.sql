WITH p AS (
  SELECT * FROM code_values WHERE code_set = 'PROVIDER'
  QUALIFY row_number() OVER (PARTITION BY groupid, client_ds_id, code_value ORDER BY update_date DESC NULLS LAST, fileid DESC NULLS LAST, code_id DESC) = 1
)
SELECT groupid, client_ds_id, code_value AS local_provider_id, 'PROVIDER' AS local_contact_type, email AS email_address, update_date
FROM p WHERE code_value <> '-1' AND update_date IS NOT NULL AND regexp_matches(email, '@.*\.', 's')
