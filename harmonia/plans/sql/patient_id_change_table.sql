SELECT DISTINCT groupid, client_ds_id, id_hx AS old_id, 'MRN' AS old_id_type, identity_new_id AS new_id, 'MRN' AS new_id_type, id_chg_date AS record_date
FROM patient_records
WHERE record_type = 'IDENTITY' AND id_type_hx = 'MRN' AND id_hx IS NOT NULL AND identity_new_id IS NOT NULL AND id_chg_date IS NOT NULL
