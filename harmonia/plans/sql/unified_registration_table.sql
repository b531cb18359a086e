WITH x AS (SELECT DISTINCT groupid, client_ds_id, patientid, hgpid FROM patient_xwalk),
j AS (
  SELECT x.hgpid, p.* FROM person_versions p JOIN x ON x.groupid = p.groupid AND x.client_ds_id = p.client_ds_id AND x.patientid = p.pat_id
), best AS (
  SELECT * FROM j WHERE updt_dt_tm IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY hgpid ORDER BY updt_dt_tm DESC, fileid DESC NULLS LAST, pat_id DESC, name_last NULLS LAST, name_first NULLS LAST, birth_dt_tm NULLS LAST) = 1
)
SELECT DISTINCT j.hgpid, j.groupid, j.client_ds_id, j.pat_id AS patientid, b.pat_id AS best_patientid, b.name_last, b.name_first, b.birth_dt_tm
FROM j JOIN best b ON b.hgpid = j.hgpid
