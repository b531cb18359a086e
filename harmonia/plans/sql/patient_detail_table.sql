-- Each distinct demographic value per patient with the latest time it was recorded.
WITH long AS (
  SELECT groupid, client_ds_id, pat_id, 'GENDER' AS t, upper(trim(sex_cd)) AS v, updt_dt_tm FROM person_versions
  UNION ALL SELECT groupid, client_ds_id, pat_id, 'RACE', upper(trim(race_cd)), updt_dt_tm FROM person_versions
  UNION ALL SELECT groupid, client_ds_id, pat_id, 'ETHNICITY', upper(trim(ethnic_cd)), updt_dt_tm FROM person_versions
  UNION ALL SELECT groupid, client_ds_id, pat_id, 'LANGUAGE', upper(trim(language_cd)), updt_dt_tm FROM person_versions
  UNION ALL SELECT groupid, client_ds_id, pat_id, 'MARITAL', upper(trim(marital_cd)), updt_dt_tm FROM person_versions
)
SELECT groupid, client_ds_id, pat_id AS patientid, t AS patientdetailtype, v AS localvalue, max(updt_dt_tm) AS patdetail_timestamp
FROM long WHERE v IS NOT NULL AND v <> ''
GROUP BY ALL
