-- One wide row per master patient: newest non-null demographics across linked records, mapped to concepts.
WITH tests AS (
  SELECT DISTINCT groupid, client_ds_id, pat_id FROM person_versions
  WHERE starts_with(lower(trim(name_last)), 'zz') OR (lower(trim(name_first)) = 'test' AND lower(trim(name_last)) = 'patient') OR upper(trim(test_yn)) = 'Y'
), links AS (SELECT DISTINCT groupid, client_ds_id, patientid, grp_mpi FROM patient_xwalk),
v AS (
  SELECT p.*, l.grp_mpi, (p.updt_dt_tm IS NOT NULL, coalesce(p.updt_dt_tm, TIMESTAMP '0001-01-01'), p.fileid) AS o,
    CASE WHEN CAST(birth_dt_tm AS DATE) <> DATE '1900-01-01' AND CAST(birth_dt_tm AS DATE) >= DATE '1860-01-01'
              AND CAST(birth_dt_tm AS DATE) <= DATE '2024-12-31' THEN CAST(birth_dt_tm AS DATE) END AS dob
  FROM person_versions p JOIN links l ON l.groupid = p.groupid AND l.client_ds_id = p.client_ds_id AND l.patientid = p.pat_id
  WHERE NOT EXISTS (SELECT 1 FROM tests t WHERE t.groupid = p.groupid AND t.client_ds_id = p.client_ds_id AND t.pat_id = p.pat_id)
), g AS (
  SELECT groupid, grp_mpi,
    arg_max(dob, (o, dob)) FILTER (WHERE dob IS NOT NULL) AS dateofbirth,
    arg_max(CAST(deceased_dt_tm AS DATE), (o, CAST(deceased_dt_tm AS DATE))) FILTER (WHERE deceased_dt_tm IS NOT NULL) AS dateofdeath,
    arg_max(sex_cd, (o, sex_cd)) FILTER (WHERE sex_cd IS NOT NULL) AS sex_cd,
    arg_max(race_cd, (o, race_cd)) FILTER (WHERE race_cd IS NOT NULL) AS race_cd,
    arg_max(ethnic_cd, (o, ethnic_cd)) FILTER (WHERE ethnic_cd IS NOT NULL) AS ethnic_cd,
    arg_max(language_cd, (o, language_cd)) FILTER (WHERE language_cd IS NOT NULL) AS language_cd,
    arg_max(marital_cd, (o, marital_cd)) FILTER (WHERE marital_cd IS NOT NULL) AS marital_cd
  FROM v GROUP BY ALL
), d AS (SELECT code_set, groupid, local_code, min(cui) AS cui FROM concept_map WHERE code_set IN ('GENDER','RACE','ETHNICITY','LANGUAGE','MARITAL') GROUP BY ALL)
SELECT g.groupid, g.grp_mpi, g.dateofbirth, g.dateofdeath,
  CASE WHEN sex_cd IS NULL THEN 'CH999999' ELSE coalesce((SELECT cui FROM d WHERE code_set = 'GENDER' AND d.groupid = g.groupid AND local_code = sex_cd),
       (SELECT cui FROM d WHERE code_set = 'GENDER' AND d.groupid IS NULL AND local_code = sex_cd), 'CH999990') END AS gender_cui,
  CASE WHEN race_cd IS NULL THEN 'CH999999' ELSE coalesce((SELECT cui FROM d WHERE code_set = 'RACE' AND d.groupid = g.groupid AND local_code = race_cd),
       (SELECT cui FROM d WHERE code_set = 'RACE' AND d.groupid IS NULL AND local_code = race_cd), 'CH999990') END AS race_cui,
  CASE WHEN ethnic_cd IS NULL THEN 'CH999999' ELSE coalesce((SELECT cui FROM d WHERE code_set = 'ETHNICITY' AND d.groupid = g.groupid AND local_code = ethnic_cd),
       (SELECT cui FROM d WHERE code_set = 'ETHNICITY' AND d.groupid IS NULL AND local_code = ethnic_cd), 'CH999990') END AS ethnicity_cui,
  CASE WHEN language_cd IS NULL THEN 'CH999999' ELSE coalesce((SELECT cui FROM d WHERE code_set = 'LANGUAGE' AND d.groupid = g.groupid AND local_code = language_cd),
       (SELECT cui FROM d WHERE code_set = 'LANGUAGE' AND d.groupid IS NULL AND local_code = language_cd), 'CH999990') END AS language_cui,
  CASE WHEN marital_cd IS NULL THEN 'CH999999' ELSE coalesce((SELECT cui FROM d WHERE code_set = 'MARITAL' AND d.groupid = g.groupid AND local_code = marital_cd),
       (SELECT cui FROM d WHERE code_set = 'MARITAL' AND d.groupid IS NULL AND local_code = marital_cd), 'CH999990') END AS marital_cui
FROM g WHERE g.dateofbirth IS NOT NULL
