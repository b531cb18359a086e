-- Canonical patient rows: test patients dropped, each field from the newest version holding it
-- (versions ordered by update time, NULLs last, then file id; ties resolve to the largest value).
WITH v AS (
  SELECT *,
    (updt_dt_tm IS NOT NULL, coalesce(updt_dt_tm, TIMESTAMP '0001-01-01'), fileid) AS o,
    CASE WHEN CAST(birth_dt_tm AS DATE) <> DATE '1900-01-01' AND CAST(birth_dt_tm AS DATE) >= DATE '1860-01-01'
              AND CAST(birth_dt_tm AS DATE) <= DATE '2024-12-31' THEN CAST(birth_dt_tm AS DATE) END AS dob
  FROM person_versions
), agg AS (
  SELECT groupid, client_ds_id, pat_id,
    max(CASE WHEN starts_with(lower(trim(name_last)), 'zz')
               OR (lower(trim(name_first)) = 'test' AND lower(trim(name_last)) = 'patient')
               OR upper(trim(test_yn)) = 'Y' THEN 1 ELSE 0 END) AS is_test,
    arg_max(dob, (o, dob)) FILTER (WHERE dob IS NOT NULL) AS dateofbirth,
    arg_max(CAST(deceased_dt_tm AS DATE), (o, CAST(deceased_dt_tm AS DATE))) FILTER (WHERE deceased_dt_tm IS NOT NULL) AS dateofdeath,
    arg_max(trim(pat_mrn_id), (o, trim(pat_mrn_id))) FILTER (WHERE pat_mrn_id IS NOT NULL) AS medicalrecordnumber,
    arg_max(active_ind, (o, active_ind)) AS active_ind
  FROM v GROUP BY ALL
)
SELECT groupid, client_ds_id, pat_id AS patientid, dateofbirth, dateofdeath, medicalrecordnumber,
  CASE WHEN active_ind = 0 THEN 'Y' ELSE 'N' END AS inactive_flag
FROM agg WHERE is_test = 0
