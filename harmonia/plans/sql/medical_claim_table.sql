-- Claim lines with diagnosis slots, cost by claim location, hashed ids and masked codes.
WITH tx AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY tx_id) AS k FROM charge_lines) WHERE k = 1),
rev AS (SELECT DISTINCT orig_rev_tx_id AS tx_id FROM tx WHERE orig_rev_tx_id IS NOT NULL),
ckept AS (
  SELECT t.*, upper(trim(proc_code)) AS cpt FROM tx t
  WHERE orig_rev_tx_id IS NULL AND tx_id NOT IN (SELECT tx_id FROM rev)
    AND EXISTS (SELECT 1 FROM rule_lists r WHERE upper(r.entity) = 'CLAIM' AND r.column_name = 'TX_TYPE_C_INCLUDE'
                AND r.groupid = t.groupid AND r.client_ds_id = t.client_ds_id AND trim(r.column_value) = trim(t.tx_type_c))
), lines AS (
  SELECT groupid, client_ds_id, hsp_account_id, pat_id, cpt, service_date,
    sum(quantity) AS quantity, sum(tx_amount) AS localchargeamount, sum(cost) AS localcost,
    arg_max(tx_id, (post_date, tx_id)) AS last_tx,
    arg_max(pat_enc_csn_id, (post_date, tx_id)) AS last_csn,
    arg_max(modifiers, (post_date, tx_id)) AS last_mods,
    arg_max(upper(trim(code_type)), (post_date, tx_id)) AS last_type
  FROM ckept GROUP BY groupid, client_ds_id, hsp_account_id, pat_id, cpt, service_date
), m AS (
  SELECT *, list_filter(list_transform(string_split(last_mods, ','), lambda x: trim(x)), lambda x: x <> '') AS mods FROM lines
), kept AS (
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
), dxcodes AS (
  SELECT encounterid, mappeddiagnosis, max(primarydiagnosis) AS prim FROM mapped WHERE mappeddiagnosis IS NOT NULL GROUP BY ALL
), dxr AS (SELECT *, row_number() OVER (PARTITION BY encounterid ORDER BY prim DESC, mappeddiagnosis) AS slot FROM dxcodes),
dxs AS (SELECT encounterid, max(CASE WHEN slot = 1 THEN mappeddiagnosis END) AS dx1, max(CASE WHEN slot = 2 THEN mappeddiagnosis END) AS dx2, max(CASE WHEN slot = 3 THEN mappeddiagnosis END) AS dx3, max(CASE WHEN slot = 4 THEN mappeddiagnosis END) AS dx4 FROM dxr GROUP BY 1), pxdict AS (
  SELECT replace(upper(trim(local_code)), '.', '') AS k,
    max(code_set = 'PX_CPT4')::INT AS h_cpt4, max(code_set = 'PX_HCPCS')::INT AS h_hcpcs,
    max(code_set = 'PX_ICD9')::INT AS h_icd9, max(code_set = 'PX_ICD10')::INT AS h_icd10,
    min(CASE WHEN code_set = 'PX_REV' THEN mapped_value END) AS rev
  FROM concept_map WHERE code_set IN ('PX_CPT4', 'PX_HCPCS', 'PX_ICD9', 'PX_ICD10', 'PX_REV') GROUP BY 1
), vcur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY pat_enc_csn_id ORDER BY update_date DESC, fileid DESC) AS rn FROM visit_versions) WHERE rn = 1
), links AS (SELECT DISTINCT groupid, client_ds_id, patientid, grp_mpi FROM patient_xwalk),
cl AS (
  SELECT m.groupid, m.client_ds_id, m.pat_id, CAST(m.last_tx AS VARCHAR) AS claimid, CAST(m.last_csn AS VARCHAR) AS encounterid, m.service_date,
    m.cpt, CASE WHEN m.last_type = 'CPT' THEN 'CPT4' ELSE m.last_type END AS decl,
    CAST(m.localcost AS DECIMAL(38,2)) AS localcost, CAST(m.localchargeamount AS DECIMAL(38,2)) AS localchargeamount,
    CASE WHEN trim(c.adt_pat_class_c) = '101' THEN '1' ELSE '2' END AS location_code, c.disch_disp_c
  FROM m LEFT JOIN vcur c ON CAST(c.pat_enc_csn_id AS VARCHAR) = CAST(m.last_csn AS VARCHAR)
), px AS (
  SELECT cl.*, pd.rev, CASE
      WHEN cl.decl IS NULL THEN CASE WHEN regexp_full_match(cl.cpt, '[0-9]{4}[0-9A-Z]') THEN 'CPT4' WHEN regexp_full_match(cl.cpt, '[A-Z][0-9]{4}') THEN 'HCPCS'
                                     WHEN regexp_full_match(cl.cpt, '[0-9]{2}\.?[0-9]{1,2}') THEN 'ICD9' WHEN regexp_full_match(cl.cpt, '[0-9A-Z]{7}') THEN 'ICD10' ELSE 'UNKNOWN' END
      WHEN cl.decl NOT IN ('CPT4', 'HCPCS', 'ICD9', 'ICD10') THEN cl.decl
      WHEN (cl.decl = 'CPT4' AND regexp_full_match(cl.cpt, '[0-9]{4}[0-9A-Z]')) OR (cl.decl = 'HCPCS' AND regexp_full_match(cl.cpt, '[A-Z][0-9]{4}'))
        OR (cl.decl = 'ICD9' AND regexp_full_match(cl.cpt, '[0-9]{2}\.?[0-9]{1,2}')) OR (cl.decl = 'ICD10' AND regexp_full_match(cl.cpt, '[0-9A-Z]{7}')) THEN cl.decl
      WHEN coalesce(pd.h_cpt4, 0) = 1 AND regexp_full_match(cl.cpt, '[0-9]{4}[0-9A-Z]') THEN 'CPT4'
      WHEN coalesce(pd.h_hcpcs, 0) = 1 AND regexp_full_match(cl.cpt, '[A-Z][0-9]{4}') THEN 'HCPCS'
      WHEN coalesce(pd.h_icd9, 0) = 1 AND regexp_full_match(cl.cpt, '[0-9]{2}\.?[0-9]{1,2}') THEN 'ICD9'
      WHEN coalesce(pd.h_icd10, 0) = 1 AND regexp_full_match(cl.cpt, '[0-9A-Z]{7}') THEN 'ICD10'
      ELSE 'UNKNOWN' END AS ptype FROM cl LEFT JOIN pxdict pd ON pd.k = replace(cl.cpt, '.', '')
)
SELECT sha256(px.claimid) AS claim_token, sha256(l.grp_mpi) AS patient_token, px.service_date, px.location_code,
  CASE WHEN px.location_code = '2' THEN '0000000' ELSE CASE WHEN px.ptype = 'ICD9' THEN substr(replace(px.cpt, '.', ''), 1, 2) || '.' || substr(replace(px.cpt, '.', ''), 3)
       WHEN px.ptype = 'REV' THEN px.rev WHEN px.ptype = 'UNKNOWN' THEN NULL ELSE px.cpt END END AS procedure_code,
  coalesce(d.dx1, '') AS dx1, coalesce(d.dx2, '') AS dx2, coalesce(d.dx3, '') AS dx3, coalesce(d.dx4, '') AS dx4,
  CASE WHEN trim(px.disch_disp_c) IS NULL OR trim(px.disch_disp_c) = '' THEN NULL
       WHEN trim(px.disch_disp_c) IN ('20','21','22','23','24','25','26','27','28','29','40','41','42') THEN '00' ELSE trim(px.disch_disp_c) END AS discharge_status,
  CAST(CASE WHEN px.location_code = '1' THEN px.localcost ELSE px.localchargeamount END AS DECIMAL(38,2)) AS standard_cost
FROM px JOIN links l ON l.groupid = px.groupid AND l.client_ds_id = px.client_ds_id AND l.patientid = px.pat_id
LEFT JOIN dxs d ON d.encounterid = px.encounterid
