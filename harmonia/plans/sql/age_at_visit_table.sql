-- Whole years from the patient's birth date to each current encounter's contact date.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY pat_enc_csn_id ORDER BY update_date DESC, fileid DESC) AS rn FROM visit_versions) WHERE rn = 1
), v AS (
  SELECT *, (updt_dt_tm IS NOT NULL, coalesce(updt_dt_tm, TIMESTAMP '0001-01-01'), fileid) AS o,
    CASE WHEN CAST(birth_dt_tm AS DATE) <> DATE '1900-01-01' AND CAST(birth_dt_tm AS DATE) >= DATE '1860-01-01'
              AND CAST(birth_dt_tm AS DATE) <= DATE '2024-12-31' THEN CAST(birth_dt_tm AS DATE) END AS dob
  FROM person_versions
), pat AS (
  SELECT groupid, client_ds_id, pat_id, arg_max(dob, (o, dob)) FILTER (WHERE dob IS NOT NULL) AS dateofbirth,
    max(CASE WHEN starts_with(lower(trim(name_last)), 'zz') OR (lower(trim(name_first)) = 'test' AND lower(trim(name_last)) = 'patient')
             OR upper(trim(test_yn)) = 'Y' THEN 1 ELSE 0 END) AS is_test
  FROM v GROUP BY ALL
)
SELECT c.pat_enc_csn_id AS encounterid, c.pat_id AS patientid, c.contact_date, p.dateofbirth,
  CASE WHEN p.dateofbirth IS NULL OR c.contact_date IS NULL OR c.contact_date < p.dateofbirth THEN NULL
       ELSE CAST(year(c.contact_date) - year(p.dateofbirth)
            - CASE WHEN month(c.contact_date) < month(p.dateofbirth)
                     OR (month(c.contact_date) = month(p.dateofbirth) AND day(c.contact_date) < day(p.dateofbirth)) THEN 1 ELSE 0 END AS INTEGER) END AS age_years
FROM cur c LEFT JOIN (SELECT * FROM pat WHERE is_test = 0) p ON p.groupid = c.groupid AND p.client_ds_id = c.client_ds_id AND p.pat_id = c.pat_id
