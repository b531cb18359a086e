SELECT DISTINCT groupid, client_ds_id, code_value AS provider_id, 'NPI' AS id_type, npi AS id_value
FROM code_values WHERE code_set = 'PROVIDER' AND npi IS NOT NULL
