-- Normalized billed procedures per master patient with a known type and mapped code.
WITH rev AS (SELECT DISTINCT orig_rev_tx_id AS tx_id FROM charge_lines WHERE orig_rev_tx_id IS NOT NULL),
px AS (
  SELECT DISTINCT groupid, client_ds_id, pat_id, CAST(pat_enc_csn_id AS VARCHAR) AS encounterid, service_date AS proceduredate,
    upper(trim(proc_code)) AS code, CASE WHEN upper(trim(code_type)) = 'CPT' THEN 'CPT4' ELSE upper(trim(code_type)) END AS code_type
  FROM charge_lines WHERE orig_rev_tx_id IS NULL AND tx_id NOT IN (SELECT tx_id FROM rev) AND upper(trim(proc_code)) <> ''
), dict AS (
  SELECT replace(upper(trim(local_code)), '.', '') AS k,
    max(code_set = 'PX_CPT4')::INT AS h_cpt4, max(code_set = 'PX_HCPCS')::INT AS h_hcpcs,
    max(code_set = 'PX_ICD9')::INT AS h_icd9, max(code_set = 'PX_ICD10')::INT AS h_icd10,
    min(CASE WHEN code_set = 'PX_REV' THEN mapped_value END) AS rev
  FROM concept_map WHERE code_set IN ('PX_CPT4', 'PX_HCPCS', 'PX_ICD9', 'PX_ICD10', 'PX_REV') GROUP BY 1
), s AS (
  SELECT p.*, d.*, regexp_full_match(code, '[0-9]{4}[0-9A-Z]') AS f_cpt4, regexp_full_match(code, '[A-Z][0-9]{4}') AS f_hcpcs,
    regexp_full_match(code, '[0-9]{2}\.?[0-9]{1,2}') AS f_icd9, regexp_full_match(code, '[0-9A-Z]{7}') AS f_icd10
  FROM px p LEFT JOIN dict d ON d.k = replace(p.code, '.', '')
), t AS (
  SELECT *, CASE
      WHEN code_type IS NULL THEN CASE WHEN f_cpt4 THEN 'CPT4' WHEN f_hcpcs THEN 'HCPCS' WHEN f_icd9 THEN 'ICD9' WHEN f_icd10 THEN 'ICD10' ELSE 'UNKNOWN' END
      WHEN code_type NOT IN ('CPT4', 'HCPCS', 'ICD9', 'ICD10') THEN code_type
      WHEN (code_type = 'CPT4' AND f_cpt4) OR (code_type = 'HCPCS' AND f_hcpcs) OR (code_type = 'ICD9' AND f_icd9) OR (code_type = 'ICD10' AND f_icd10) THEN code_type
      WHEN coalesce(h_cpt4, 0) = 1 AND f_cpt4 THEN 'CPT4' WHEN coalesce(h_hcpcs, 0) = 1 AND f_hcpcs THEN 'HCPCS'
      WHEN coalesce(h_icd9, 0) = 1 AND f_icd9 THEN 'ICD9' WHEN coalesce(h_icd10, 0) = 1 AND f_icd10 THEN 'ICD10'
      ELSE 'UNKNOWN' END AS codetype
  FROM s
), m AS (
  SELECT *, CASE WHEN codetype = 'ICD9' THEN substr(replace(code, '.', ''), 1, 2) || '.' || substr(replace(code, '.', ''), 3)
                 WHEN codetype = 'REV' THEN rev WHEN codetype = 'UNKNOWN' THEN NULL ELSE code END AS mappedcode FROM t
), links AS (SELECT DISTINCT groupid, client_ds_id, patientid, grp_mpi FROM patient_xwalk)
SELECT DISTINCT m.groupid, l.grp_mpi, m.encounterid, m.proceduredate, m.codetype, m.mappedcode
FROM m JOIN links l ON l.groupid = m.groupid AND l.client_ds_id = m.client_ds_id AND l.patientid = m.pat_id
WHERE m.codetype IS NOT NULL AND m.mappedcode IS NOT NULL AND m.codetype <> 'UNKNOWN'
