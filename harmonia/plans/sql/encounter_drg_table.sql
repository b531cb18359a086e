-- First-priority MS and APR diagnosis-related groups per encounter, side by side.
WITH d AS (
  SELECT pat_enc_csn_id,
    CASE WHEN length(trim(drg_code)) < 3 THEN lpad(trim(drg_code), 3, '0') ELSE right(trim(drg_code), 3) END AS code,
    upper(trim(drg_type)) AS type, drg_priority, update_date, fileid
  FROM visit_versions WHERE drg_code IS NOT NULL AND upper(trim(drg_type)) IN ('MS', 'APR')
), best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY pat_enc_csn_id, type ORDER BY drg_priority ASC NULLS LAST, update_date DESC, fileid DESC, code DESC) AS rn FROM d) WHERE rn = 1
), ms AS (SELECT local_code, min(cui) AS cui FROM concept_map WHERE code_set = 'DRG_MS' GROUP BY 1),
apr AS (SELECT local_code, min(cui) AS cui FROM concept_map WHERE code_set = 'DRG_APR' GROUP BY 1),
wide AS (
  SELECT pat_enc_csn_id, max(CASE WHEN type = 'MS' THEN code END) AS ms_drg, max(CASE WHEN type = 'APR' THEN code END) AS apr_drg
  FROM best GROUP BY 1
)
SELECT w.pat_enc_csn_id AS encounterid, w.ms_drg, ms.cui AS ms_drg_cui, w.apr_drg, apr.cui AS apr_drg_cui
FROM wide w LEFT JOIN ms ON ms.local_code = w.ms_drg LEFT JOIN apr ON apr.local_code = w.apr_drg
