-- Canonical diagnosis row count against its source rows, with truncated percent error.
WITH kept AS (
  SELECT d.*, CASE WHEN upper(trim(dx_code)) <> '' THEN upper(trim(dx_code)) END AS given, CAST(dx_date AS DATE) AS day
  FROM dx_events d
  WHERE NOT EXISTS (SELECT 1 FROM rule_lists r WHERE upper(r.entity) = 'DIAGNOSIS' AND r.column_name = 'DX_SOURCE_EXCLUDE'
                    AND r.groupid = d.groupid AND r.client_ds_id = d.client_ds_id AND trim(r.column_value) = trim(d.dx_source))
    AND (upper(trim(dx_status)) IS NULL OR upper(trim(dx_status)) <> 'DELETED')
), hist AS (
  SELECT k.dx_id, k.day, min({'mapped_value': h.mapped_value, 'description': h.description}) AS m
  FROM (SELECT DISTINCT dx_id, day FROM kept WHERE given IS NULL AND dx_id IS NOT NULL) k
  JOIN concept_map h ON h.code_set = 'EDG_HISTORY' AND h.mapped_value IS NOT NULL AND h.local_code = k.dx_id AND (h.eff_start IS NULL OR k.day >= h.eff_start) AND (h.eff_end IS NULL OR k.day <= h.eff_end)
  GROUP BY ALL
), cur AS (SELECT local_code AS dx_id, min({'mapped_value': mapped_value, 'description': description}) AS m FROM concept_map WHERE code_set = 'EDG_CURRENT' AND mapped_value IS NOT NULL GROUP BY 1),
res AS (
  SELECT k.*, coalesce(k.given, coalesce(h.m, c.m).mapped_value) AS code,
    CASE WHEN k.given IS NOT NULL THEN CASE WHEN upper(trim(k.code_type)) = 'ICD-10-CM' THEN 'ICD10' ELSE upper(trim(k.code_type)) END
         ELSE upper(coalesce(h.m, c.m).description) END AS codetype
  FROM kept k LEFT JOIN hist h ON h.dx_id = k.dx_id AND h.day = k.day LEFT JOIN cur c ON c.dx_id = k.dx_id
), rule AS (SELECT groupid, client_ds_id, max(trim(column_value)) AS dual FROM rule_lists WHERE upper(entity) = 'DIAGNOSIS' AND column_name = 'DUAL_CODE_RULE' GROUP BY ALL),
flagged AS (
  SELECT r.*, u.dual,
    max(CASE WHEN codetype = 'ICD9' THEN 1 ELSE 0 END) OVER (PARTITION BY r.groupid, r.client_ds_id, pat_enc_csn_id, line) AS has9,
    max(CASE WHEN codetype = 'ICD10' THEN 1 ELSE 0 END) OVER (PARTITION BY r.groupid, r.client_ds_id, pat_enc_csn_id, line) AS has10
  FROM res r LEFT JOIN rule u ON u.groupid = r.groupid AND u.client_ds_id = r.client_ds_id WHERE code IS NOT NULL AND code <> ''
), target AS (
  SELECT DISTINCT groupid, client_ds_id, pat_id, pat_enc_csn_id, dx_date, code, codetype, CASE WHEN upper(trim(primary_yn)) = 'Y' THEN 1 ELSE 0 END, dx_source
  FROM flagged
  WHERE NOT coalesce(upper(coalesce(dual, '')) = 'Y' AND has9 = 1 AND has10 = 1
           AND ((codetype = 'ICD10' AND coalesce(dx_date < TIMESTAMP '2015-10-01', false))
             OR (codetype = 'ICD9' AND NOT coalesce(dx_date < TIMESTAMP '2015-10-01', false))), false)
), c AS (SELECT (SELECT count(*) FROM target) AS target_count, (SELECT count(*) FROM dx_events) AS source_count)
SELECT 'build_diagnosis' AS target, target_count, source_count, source_count - target_count AS difference,
  CAST(CASE WHEN source_count = 0 THEN 0 ELSE trunc((source_count - target_count) * 10000 / source_count) / 100 END AS DECIMAL(10,2)) AS percent_error
FROM c
