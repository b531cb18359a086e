-- Inpatient stays with five diagnosis and five procedure slots, patients hashed, discharge status masked.
WITH vcur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY pat_enc_csn_id ORDER BY update_date DESC, fileid DESC) AS rn FROM visit_versions) WHERE rn = 1
), r AS (
  SELECT groupid, client_ds_id, column_name, trim(column_value) AS v FROM rule_lists WHERE upper(entity) = 'CLINICALENCOUNTER'
), ekept AS (
  SELECT c.* FROM vcur c
  WHERE trim(c.appt_status_c) IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM r WHERE r.groupid = c.groupid AND r.client_ds_id = c.client_ds_id AND r.column_name = 'APPT_STATUS_C' AND r.v = trim(c.appt_status_c))
    AND (NOT EXISTS (SELECT 1 FROM r WHERE r.groupid = c.groupid AND r.client_ds_id = c.client_ds_id AND r.column_name = 'ENC_TYPE_C_INCLUDE')
         OR EXISTS (SELECT 1 FROM r WHERE r.groupid = c.groupid AND r.client_ds_id = c.client_ds_id AND r.column_name = 'ENC_TYPE_C_INCLUDE' AND r.v = trim(c.enc_type_c)))
), d AS (
  SELECT *, CASE WHEN CAST(hosp_admsn_time AS DATE) <> DATE '1900-01-01' THEN hosp_admsn_time END AS adm FROM ekept
), enc AS (SELECT groupid, client_ds_id, CAST(pat_enc_csn_id AS VARCHAR) AS encounterid, pat_id AS patientid, trim(department_id) AS facilityid,
  adm AS admittime, checkin_time AS arrivaltime,
  CASE WHEN CAST(hosp_disch_time AS DATE) = DATE '2100-12-31' OR strftime(hosp_disch_time, '%H:%M:%S.%f') = '23:59:00.000000'
            OR hosp_disch_time < adm THEN NULL ELSE hosp_disch_time END AS dischargetime,
  trim(adt_pat_class_c) AS localpatienttype, trim(disch_disp_c) AS localdischargedisposition, trim(drg_code) AS localdrg,
  trim(enc_type_c) AS localencountertype, trim(fin_class_c) AS localfinancialclass
FROM d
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
dxs AS (SELECT encounterid, max(CASE WHEN slot = 1 THEN mappeddiagnosis END) AS dx1, max(CASE WHEN slot = 2 THEN mappeddiagnosis END) AS dx2, max(CASE WHEN slot = 3 THEN mappeddiagnosis END) AS dx3, max(CASE WHEN slot = 4 THEN mappeddiagnosis END) AS dx4, max(CASE WHEN slot = 5 THEN mappeddiagnosis END) AS dx5 FROM dxr GROUP BY 1), pxdict AS (
  SELECT replace(upper(trim(local_code)), '.', '') AS k,
    max(code_set = 'PX_CPT4')::INT AS h_cpt4, max(code_set = 'PX_HCPCS')::INT AS h_hcpcs,
    max(code_set = 'PX_ICD9')::INT AS h_icd9, max(code_set = 'PX_ICD10')::INT AS h_icd10,
    min(CASE WHEN code_set = 'PX_REV' THEN mapped_value END) AS rev
  FROM concept_map WHERE code_set IN ('PX_CPT4', 'PX_HCPCS', 'PX_ICD9', 'PX_ICD10', 'PX_REV') GROUP BY 1
), links AS (SELECT DISTINCT groupid, client_ds_id, patientid, grp_mpi FROM patient_xwalk),
rev AS (SELECT DISTINCT orig_rev_tx_id AS tx_id FROM charge_lines WHERE orig_rev_tx_id IS NOT NULL),
prc AS (
  SELECT DISTINCT groupid, client_ds_id, pat_id, CAST(pat_enc_csn_id AS VARCHAR) AS encounterid, service_date AS proceduredate,
    upper(trim(proc_code)) AS code, CASE WHEN upper(trim(code_type)) = 'CPT' THEN 'CPT4' ELSE upper(trim(code_type)) END AS decl
  FROM charge_lines WHERE orig_rev_tx_id IS NULL AND tx_id NOT IN (SELECT tx_id FROM rev) AND upper(trim(proc_code)) <> ''
), pxt AS (
  SELECT p.*, pd.rev, CASE
      WHEN p.decl IS NULL THEN CASE WHEN regexp_full_match(p.code, '[0-9]{4}[0-9A-Z]') THEN 'CPT4' WHEN regexp_full_match(p.code, '[A-Z][0-9]{4}') THEN 'HCPCS'
                                     WHEN regexp_full_match(p.code, '[0-9]{2}\.?[0-9]{1,2}') THEN 'ICD9' WHEN regexp_full_match(p.code, '[0-9A-Z]{7}') THEN 'ICD10' ELSE 'UNKNOWN' END
      WHEN p.decl NOT IN ('CPT4', 'HCPCS', 'ICD9', 'ICD10') THEN p.decl
      WHEN (p.decl = 'CPT4' AND regexp_full_match(p.code, '[0-9]{4}[0-9A-Z]')) OR (p.decl = 'HCPCS' AND regexp_full_match(p.code, '[A-Z][0-9]{4}'))
        OR (p.decl = 'ICD9' AND regexp_full_match(p.code, '[0-9]{2}\.?[0-9]{1,2}')) OR (p.decl = 'ICD10' AND regexp_full_match(p.code, '[0-9A-Z]{7}')) THEN p.decl
      WHEN coalesce(pd.h_cpt4, 0) = 1 AND regexp_full_match(p.code, '[0-9]{4}[0-9A-Z]') THEN 'CPT4'
      WHEN coalesce(pd.h_hcpcs, 0) = 1 AND regexp_full_match(p.code, '[A-Z][0-9]{4}') THEN 'HCPCS'
      WHEN coalesce(pd.h_icd9, 0) = 1 AND regexp_full_match(p.code, '[0-9]{2}\.?[0-9]{1,2}') THEN 'ICD9'
      WHEN coalesce(pd.h_icd10, 0) = 1 AND regexp_full_match(p.code, '[0-9A-Z]{7}') THEN 'ICD10'
      ELSE 'UNKNOWN' END AS ptype FROM prc p LEFT JOIN pxdict pd ON pd.k = replace(p.code, '.', '')
), pxm AS (
  SELECT encounterid, proceduredate, substr(CASE WHEN ptype = 'ICD9' THEN substr(replace(code, '.', ''), 1, 2) || '.' || substr(replace(code, '.', ''), 3)
       WHEN ptype = 'REV' THEN rev WHEN ptype = 'UNKNOWN' THEN NULL ELSE code END, 1, 7) AS pc
  FROM pxt WHERE ptype IN ('ICD9', 'ICD10')
), pxc AS (SELECT encounterid, pc, min(proceduredate) AS first FROM pxm WHERE pc IS NOT NULL GROUP BY ALL),
pxr AS (SELECT *, row_number() OVER (PARTITION BY encounterid ORDER BY first, pc) AS slot FROM pxc),
pxs AS (SELECT encounterid, max(CASE WHEN slot = 1 THEN pc END) AS px1, max(CASE WHEN slot = 2 THEN pc END) AS px2, max(CASE WHEN slot = 3 THEN pc END) AS px3, max(CASE WHEN slot = 4 THEN pc END) AS px4, max(CASE WHEN slot = 5 THEN pc END) AS px5 FROM pxr GROUP BY 1)
SELECT sha256(e.encounterid) AS stay_token, sha256(l.grp_mpi) AS patient_token, e.admittime, e.dischargetime, e.localdrg AS drg,
  CASE WHEN trim(e.localdischargedisposition) IS NULL OR trim(e.localdischargedisposition) = '' THEN NULL
       WHEN trim(e.localdischargedisposition) IN ('20','21','22','23','24','25','26','27','28','29','40','41','42') THEN '00' ELSE trim(e.localdischargedisposition) END AS discharge_status,
  coalesce(d.dx1, '') AS dx1, coalesce(d.dx2, '') AS dx2, coalesce(d.dx3, '') AS dx3, coalesce(d.dx4, '') AS dx4, coalesce(d.dx5, '') AS dx5,
  coalesce(p.px1, '0000') AS px1, coalesce(p.px2, '0000') AS px2, coalesce(p.px3, '0000') AS px3, coalesce(p.px4, '0000') AS px4, coalesce(p.px5, '0000') AS px5
FROM enc e JOIN links l ON l.groupid = e.groupid AND l.client_ds_id = e.client_ds_id AND l.patientid = e.patientid
LEFT JOIN dxs d ON d.encounterid = e.encounterid LEFT JOIN pxs p ON p.encounterid = e.encounterid
WHERE e.localpatienttype = '101' OR e.localencountertype = '3'
