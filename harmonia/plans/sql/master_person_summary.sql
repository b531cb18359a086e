-- One row per master person across every linked local record.
WITH links AS (SELECT DISTINCT groupid, client_ds_id, patientid, hgpid FROM patient_xwalk)
SELECT l.hgpid,
  min(CASE WHEN CAST(p.birth_dt_tm AS DATE) <> DATE '1900-01-01' AND CAST(p.birth_dt_tm AS DATE) >= DATE '1860-01-01'
           AND CAST(p.birth_dt_tm AS DATE) <= DATE '2024-12-31' THEN CAST(p.birth_dt_tm AS DATE) END) AS birth_date,
  max(CAST(p.deceased_dt_tm AS DATE)) AS death_date,
  max(upper(trim(p.sex_cd))) AS sex, max(upper(trim(p.race_cd))) AS race, max(upper(trim(p.ethnic_cd))) AS ethnicity,
  max(upper(trim(p.language_cd))) AS language, max(substr(trim(p.zip), 1, 5)) AS zip5,
  count(DISTINCT (p.groupid, p.client_ds_id, p.pat_id)) AS source_count
FROM person_versions p JOIN links l ON l.groupid = p.groupid AND l.client_ds_id = p.client_ds_id AND l.patientid = p.pat_id
GROUP BY l.hgpid
