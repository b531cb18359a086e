-- Procedure code system inferred from declared type, code shape and dictionary hits, and the standard form.
WITH base AS (
  SELECT DISTINCT upper(trim(proc_code)) AS proc_code,
    CASE WHEN upper(trim(code_type)) = 'CPT' THEN 'CPT4' ELSE upper(trim(code_type)) END AS code_type
  FROM charge_lines WHERE proc_code IS NOT NULL
), dict AS (
  SELECT replace(upper(trim(local_code)), '.', '') AS k,
    max(code_set = 'PX_CPT4')::INT AS h_cpt4, max(code_set = 'PX_HCPCS')::INT AS h_hcpcs,
    max(code_set = 'PX_ICD9')::INT AS h_icd9, max(code_set = 'PX_ICD10')::INT AS h_icd10,
    min(CASE WHEN code_set = 'PX_REV' THEN mapped_value END) AS rev
  FROM concept_map WHERE code_set IN ('PX_CPT4', 'PX_HCPCS', 'PX_ICD9', 'PX_ICD10', 'PX_REV') GROUP BY 1
), s AS (
  SELECT b.*, d.*,
    regexp_full_match(proc_code, '[0-9]{4}[0-9A-Z]') AS f_cpt4,
    regexp_full_match(proc_code, '[A-Z][0-9]{4}') AS f_hcpcs,
    regexp_full_match(proc_code, '[0-9]{2}\.?[0-9]{1,2}') AS f_icd9,
    regexp_full_match(proc_code, '[0-9A-Z]{7}') AS f_icd10
  FROM base b LEFT JOIN dict d ON d.k = replace(b.proc_code, '.', '')
), t AS (
  SELECT *,
    CASE
      WHEN code_type IS NULL THEN
        CASE WHEN f_cpt4 THEN 'CPT4' WHEN f_hcpcs THEN 'HCPCS' WHEN f_icd9 THEN 'ICD9' WHEN f_icd10 THEN 'ICD10' ELSE 'UNKNOWN' END
      WHEN code_type NOT IN ('CPT4', 'HCPCS', 'ICD9', 'ICD10') THEN code_type
      WHEN (code_type = 'CPT4' AND f_cpt4) OR (code_type = 'HCPCS' AND f_hcpcs) OR (code_type = 'ICD9' AND f_icd9) OR (code_type = 'ICD10' AND f_icd10) THEN code_type
      WHEN coalesce(h_cpt4, 0) = 1 AND f_cpt4 THEN 'CPT4'
      WHEN coalesce(h_hcpcs, 0) = 1 AND f_hcpcs THEN 'HCPCS'
      WHEN coalesce(h_icd9, 0) = 1 AND f_icd9 THEN 'ICD9'
      WHEN coalesce(h_icd10, 0) = 1 AND f_icd10 THEN 'ICD10'
      ELSE 'UNKNOWN' END AS codetype
  FROM s
)
SELECT proc_code, code_type, codetype,
  CASE WHEN codetype = 'ICD9' THEN substr(replace(proc_code, '.', ''), 1, 2) || '.' || substr(replace(proc_code, '.', ''), 3)
       WHEN codetype = 'REV' THEN rev
       WHEN codetype = 'UNKNOWN' THEN NULL
       ELSE proc_code END AS mappedcode
FROM t
