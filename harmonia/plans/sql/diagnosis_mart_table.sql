-- Normalized, non-null diagnosis codes per master patient with a problem-list flag.
WITH kept AS (
  SELECT d.*, CASE WHEN upper(trim(dx_code)) <> '' THEN upper(trim(dx_code)) END AS given, CAST(dx_date AS DATE) AS day
  FROM dx_events d
  WHERE NOT EXISTS (SELECT 1 FROM rule_lists r WHERE upper(r.entity) = 'DIAGNOSIS' AND r.column_name = 'DX_SOURCE_EXCLUDE'
                    AND r.groupid = d.groupid AND r.client_ds_id = d.client_ds_id AND trim(r.column_value) = trim(d.dx_source))
    AND (upper(trim(dx_status)) IS NULL OR upper(trim(dx_status)) <> 'DELETED')
), hist AS (
  SELECT k.dx_id, k.day, min({'mapped_value': h.mapped_value, 'description': h.description}) AS m
  FROM (SELECT DISTINCT dx_id, day FROM kept WHERE given IS NULL AND dx_id IS NOT NULL) k
  JOIN concept_map h ON h.code_set = 'EDG_HISTORY' AND h.mapped_value IS NOT NULL AND h.local_code = k.dx_id
   AND (h.eff_start IS NULL OR k.day >= h.eff_start) AND (h.eff_end IS NULL OR k.day <= h.eff_end)
  GROUP BY ALL
), cur AS (
  SELECT local_code AS dx_id, min({'mapped_value': mapped_value, 'description': description}) AS m FROM concept_map WHERE code_set = 'EDG_CURRENT' AND mapped_value IS NOT NULL GROUP BY 1
), res AS (
  SELECT k.*, coalesce(k.given, coalesce(h.m, c.m).mapped_value) AS code,
    CASE WHEN k.given IS NOT NULL THEN
           CASE WHEN upper(trim(k.code_type)) = 'ICD-10-CM' THEN 'ICD10' ELSE upper(trim(k.code_type)) END
         ELSE upper(coalesce(h.m, c.m).description) END AS codetype
  FROM kept k LEFT JOIN hist h ON h.dx_id = k.dx_id AND h.day = k.day LEFT JOIN cur c ON c.dx_id = k.dx_id
), rule AS (
  SELECT groupid, client_ds_id, max(trim(column_value)) AS dual FROM rule_lists
  WHERE upper(entity) = 'DIAGNOSIS' AND column_name = 'DUAL_CODE_RULE' GROUP BY ALL
), flagged AS (
  SELECT r.*, u.dual,
    max(CASE WHEN codetype = 'ICD9' THEN 1 ELSE 0 END) OVER (PARTITION BY r.groupid, r.client_ds_id, pat_enc_csn_id, line) AS has9,
    max(CASE WHEN codetype = 'ICD10' THEN 1 ELSE 0 END) OVER (PARTITION BY r.groupid, r.client_ds_id, pat_enc_csn_id, line) AS has10
  FROM res r LEFT JOIN rule u ON u.groupid = r.groupid AND u.client_ds_id = r.client_ds_id
  WHERE code IS NOT NULL AND code <> ''
), dxrows AS (
SELECT DISTINCT groupid, client_ds_id, pat_id AS patientid, CAST(pat_enc_csn_id AS VARCHAR) AS encounterid, dx_date AS dx_timestamp,
  code AS localdiagnosis, codetype, CASE WHEN upper(trim(primary_yn)) = 'Y' THEN 1 ELSE 0 END AS primarydiagnosis, dx_source AS sourceid
FROM flagged
WHERE NOT coalesce(upper(coalesce(dual, '')) = 'Y' AND has9 = 1 AND has10 = 1
           AND ((codetype = 'ICD10' AND coalesce(dx_date < TIMESTAMP '2015-10-01', false))
             OR (codetype = 'ICD9' AND NOT coalesce(dx_date < TIMESTAMP '2015-10-01', false))), false)
), dict AS (
  SELECT local_code, max(code_set = 'DX_ICD9')::INT AS in9, max(code_set = 'DX_ICD10')::INT AS in10
  FROM concept_map WHERE code_set IN ('DX_ICD9', 'DX_ICD10') GROUP BY 1
), mt AS (
  SELECT b.*, CASE
      WHEN b.code_type IS NOT NULL AND b.code_type NOT IN ('ICD9', 'ICD10') THEN b.code_type
      WHEN coalesce(d.in9, 0) = 1 AND coalesce(d.in10, 0) = 0 THEN 'ICD9'
      WHEN coalesce(d.in10, 0) = 1 AND coalesce(d.in9, 0) = 0 THEN 'ICD10'
      WHEN b.code_type = 'ICD9' THEN CASE WHEN regexp_full_match(b.dx_code, '[0-9EV].{2,4}') THEN 'ICD9' ELSE 'UNKNOWN' END
      WHEN b.code_type = 'ICD10' THEN CASE WHEN regexp_full_match(b.dx_code, '[A-Z][0-9].{1,5}') THEN 'ICD10' ELSE 'UNKNOWN' END
      WHEN length(b.dx_code) < 3 OR length(b.dx_code) > 7 THEN 'OTHER'
      WHEN regexp_full_match(substr(b.dx_code, 1, 1), '[0-9]') THEN 'ICD9'
      WHEN substr(b.dx_code, 1, 1) IN ('E', 'V') THEN CASE WHEN coalesce(b.dx_date < TIMESTAMP '2015-10-01', false) THEN 'ICD9' ELSE 'ICD10' END
      WHEN regexp_full_match(substr(b.dx_code, 1, 1), '[A-Z]') THEN 'ICD10'
      ELSE 'OTHER' END AS mapped_codetype
  FROM (SELECT x.*, replace(upper(trim(x.localdiagnosis)), '.', '') AS dx_code,
          CASE WHEN upper(trim(x.codetype)) = 'ICD-10-CM' THEN 'ICD10' ELSE upper(trim(x.codetype)) END AS code_type,
          x.dx_timestamp AS dx_date FROM dxrows x) b
  LEFT JOIN dict d ON d.local_code = b.dx_code
), mapped AS (
  SELECT *, CASE WHEN mapped_codetype IN ('ICD9', 'ICD10') THEN
    CASE WHEN length(dx_code) > (CASE WHEN mapped_codetype = 'ICD9' AND starts_with(dx_code, 'E') THEN 4 ELSE 3 END)
         THEN substr(dx_code, 1, CASE WHEN mapped_codetype = 'ICD9' AND starts_with(dx_code, 'E') THEN 4 ELSE 3 END) || '.' ||
              substr(dx_code, (CASE WHEN mapped_codetype = 'ICD9' AND starts_with(dx_code, 'E') THEN 4 ELSE 3 END) + 1)
         ELSE dx_code END END AS mappeddiagnosis
  FROM mt
), links AS (SELECT DISTINCT groupid, client_ds_id, patientid, grp_mpi FROM patient_xwalk)
SELECT DISTINCT m.groupid, l.grp_mpi, m.encounterid, m.dx_timestamp, m.mappeddiagnosis, m.mapped_codetype AS codetype, m.primarydiagnosis,
  CASE WHEN m.sourceid = 'PROBLEM' THEN 'Y' ELSE 'N' END AS problemlist_flag
FROM mapped m JOIN links l ON l.groupid = m.groupid AND l.client_ds_id = m.client_ds_id AND l.patientid = m.patientid
WHERE m.mappeddiagnosis IS NOT NULL
