WITH v AS (
  SELECT * FROM person_versions
  QUALIFY row_number() OVER (PARTITION BY groupid, client_ds_id, pat_id ORDER BY updt_dt_tm DESC NULLS LAST, fileid DESC, pat_mrn_id NULLS LAST, name_last NULLS LAST, name_first NULLS LAST, email NULLS LAST, ssn NULLS LAST,
    home_ph_area NULLS LAST, home_ph_exch NULLS LAST, home_ph_num NULLS LAST, birth_dt_tm NULLS LAST, sex_cd NULLS LAST) = 1
), k AS (
  SELECT *, replace(trim(ssn), '-', '') AS s, regexp_replace(upper(trim(name_last)), '[^\p{L}]', '', 'g') AS l, regexp_replace(upper(trim(name_first)), '[^\p{L}]', '', 'g') AS f,
    CASE WHEN length(home_ph_area) = 3 AND length(home_ph_exch) = 3 AND length(home_ph_num) = 4 THEN home_ph_area || home_ph_exch || home_ph_num END AS phone, lower(trim(email)) AS mail
  FROM v
)
SELECT groupid, client_ds_id, pat_id AS patientid,
  CASE WHEN regexp_full_match(trim(ssn), '[0-9]{9}|[0-9]{3}-[0-9]{2}-[0-9]{4}') AND s[1:3] NOT IN ('000', '666') AND s[1:1] <> '9' AND s[4:5] <> '00' AND s[6:9] <> '0000'
    AND s <> repeat(s[1:1], 9) THEN s END AS ssn,
  CASE WHEN length(l) >= 2 AND length(f) >= 2 AND NOT regexp_matches(l, '^(ZZ|TEST)') AND NOT regexp_matches(f, '^(ZZ|TEST)') THEN l || ',' || f END AS name,
  birth_dt_tm::DATE AS birth_date, CASE WHEN trim(pat_mrn_id) NOT IN ('', '0', '-1') THEN groupid || '.' || trim(pat_mrn_id) END AS record_number, phone,
  coalesce(CASE WHEN regexp_full_match(mail, '[^@ ]+@[^@ ]+') THEN mail END, nullif(phone, '0000000000')) AS contact,
  CASE left(lower(trim(sex_cd)), 1) WHEN 'f' THEN 'F' WHEN 'm' THEN 'M' END AS sex
FROM k
