-- Diagnosis code system inferred from declared type, dictionaries and code shape, and the dotted form.
WITH base AS (
  SELECT DISTINCT replace(upper(trim(dx_code)), '.', '') AS dx_code,
    CASE WHEN upper(trim(code_type)) = 'ICD-10-CM' THEN 'ICD10' ELSE upper(trim(code_type)) END AS code_type, dx_date
  FROM dx_events WHERE replace(upper(trim(dx_code)), '.', '') <> ''
), dict AS (
  SELECT local_code, max(code_set = 'DX_ICD9')::INT AS in9, max(code_set = 'DX_ICD10')::INT AS in10
  FROM concept_map WHERE code_set IN ('DX_ICD9', 'DX_ICD10') GROUP BY 1
), t AS (
  SELECT b.*,
    CASE
      WHEN b.code_type IS NOT NULL AND b.code_type NOT IN ('ICD9', 'ICD10') THEN b.code_type
      WHEN coalesce(d.in9, 0) = 1 AND coalesce(d.in10, 0) = 0 THEN 'ICD9'
      WHEN coalesce(d.in10, 0) = 1 AND coalesce(d.in9, 0) = 0 THEN 'ICD10'
      WHEN b.code_type = 'ICD9' THEN CASE WHEN regexp_full_match(b.dx_code, '[0-9EV].{2,4}') THEN 'ICD9' ELSE 'UNKNOWN' END
      WHEN b.code_type = 'ICD10' THEN CASE WHEN regexp_full_match(b.dx_code, '[A-Z][0-9].{1,5}') THEN 'ICD10' ELSE 'UNKNOWN' END
      WHEN length(b.dx_code) < 3 OR length(b.dx_code) > 7 THEN 'OTHER'
      WHEN regexp_full_match(substr(b.dx_code, 1, 1), '[0-9]') THEN 'ICD9'
      WHEN substr(b.dx_code, 1, 1) IN ('E', 'V') THEN CASE WHEN coalesce(b.dx_date < TIMESTAMP '2015-10-01', false) THEN 'ICD9' ELSE 'ICD10' END
      WHEN regexp_full_match(substr(b.dx_code, 1, 1), '[A-Z]') THEN 'ICD10'
      ELSE 'OTHER' END AS codetype
  FROM base b LEFT JOIN dict d ON d.local_code = b.dx_code
), p AS (SELECT *, CASE WHEN codetype = 'ICD9' AND starts_with(dx_code, 'E') THEN 4 ELSE 3 END AS pos FROM t)
SELECT dx_code, code_type, dx_date, codetype,
  CASE WHEN codetype IN ('ICD9', 'ICD10') THEN
    CASE WHEN length(dx_code) > pos THEN substr(dx_code, 1, pos) || '.' || substr(dx_code, pos + 1) ELSE dx_code END END AS mappeddiagnosis
FROM p
