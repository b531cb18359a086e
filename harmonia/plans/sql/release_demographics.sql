-- Release-safe demographics per real patient: birth year, ZIP3, gender letter, state.
WITH v AS (
  SELECT *, (updt_dt_tm IS NOT NULL, coalesce(updt_dt_tm, TIMESTAMP '0001-01-01'), fileid) AS o,
    CASE WHEN CAST(birth_dt_tm AS DATE) <> DATE '1900-01-01' AND CAST(birth_dt_tm AS DATE) >= DATE '1860-01-01'
              AND CAST(birth_dt_tm AS DATE) <= DATE '2024-12-31' THEN CAST(birth_dt_tm AS DATE) END AS dob
  FROM person_versions
), p AS (
  SELECT groupid, client_ds_id, pat_id,
    max(CASE WHEN starts_with(lower(trim(name_last)), 'zz') OR (lower(trim(name_first)) = 'test' AND lower(trim(name_last)) = 'patient')
             OR upper(trim(test_yn)) = 'Y' THEN 1 ELSE 0 END) AS is_test,
    arg_max(dob, (o, dob)) FILTER (WHERE dob IS NOT NULL) AS dateofbirth,
    arg_max({'a': active_ind, 's': sex_cd, 'z': zip, 't': state},
            (o, {'a': active_ind, 's': coalesce(sex_cd, ''), 'z': coalesce(zip, ''), 't': coalesce(state, '')})) AS cur
  FROM v GROUP BY ALL
), states AS (SELECT DISTINCT local_code FROM concept_map WHERE code_set = 'STATE')
SELECT groupid, client_ds_id, pat_id AS patientid,
  CAST(CASE WHEN dateofbirth IS NULL THEN 9999 WHEN dateofbirth < DATE '1860-01-01' OR year(dateofbirth) > 2024 THEN 0
            WHEN 2024 - year(dateofbirth) > 89 THEN 1934 ELSE year(dateofbirth) END AS INTEGER) AS birth_year,
  CASE WHEN regexp_full_match(trim(cur.z), '[0-9]{5}|[0-9]{9}|[0-9]{5}-[0-9]{4}') THEN substr(trim(cur.z), 1, 3) ELSE '000' END AS zip3,
  CASE WHEN starts_with(upper(trim(cur.s)), 'M') THEN 'M' WHEN starts_with(upper(trim(cur.s)), 'F') THEN 'F' ELSE 'U' END AS gender,
  CASE WHEN upper(trim(cur.t)) IN (SELECT local_code FROM states) THEN upper(trim(cur.t)) ELSE 'UN' END AS state
FROM p WHERE is_test = 0
