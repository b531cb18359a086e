-- One identity row per claim member: hashed id, master id and generalized demographics.
WITH dec AS (
  SELECT *,
    CAST(try_strptime(CASE WHEN regexp_full_match(trim(dtefilled), '[0-9]{8}') THEN trim(dtefilled)
                           WHEN regexp_full_match(trim(dtefilled), '[01][0-9]{6}') AND trim(dtefilled) <> '0000000'
                             THEN (CASE WHEN substr(trim(dtefilled), 1, 1) = '1' THEN '20' ELSE '19' END) || substr(trim(dtefilled), 2, 6) END, '%Y%m%d') AS DATE) AS fill
  FROM rx_claims
), m AS (
  SELECT memberid, arg_max({'dob': member_dob, 'g': member_gender, 'z': member_zip},
                            (fill IS NOT NULL, coalesce(fill, DATE '0001-01-01'), fileid, rxclaimnbr,
                             {'dob': member_dob, 'g': member_gender, 'z': member_zip})) AS d
  FROM dec GROUP BY 1
), x AS (SELECT patientid, min(grp_mpi) AS grp_mpi FROM patient_xwalk WHERE groupid = 'H900' AND client_ds_id = 9001 GROUP BY 1),
b AS (
  SELECT m.*, x.grp_mpi,
    CAST(try_strptime(CASE WHEN regexp_full_match(trim(d.dob), '[0-9]{8}') THEN trim(d.dob)
                           WHEN regexp_full_match(trim(d.dob), '[01][0-9]{6}') AND trim(d.dob) <> '0000000'
                             THEN (CASE WHEN substr(trim(d.dob), 1, 1) = '1' THEN '20' ELSE '19' END) || substr(trim(d.dob), 2, 6) END, '%Y%m%d') AS DATE) AS born
  FROM m LEFT JOIN x ON x.patientid = m.memberid
)
SELECT sha256(memberid) AS member_token, grp_mpi,
  CAST(CASE WHEN born IS NULL THEN 9999 WHEN born < DATE '1860-01-01' OR year(born) > 2024 THEN 0
            WHEN 2024 - year(born) > 89 THEN 1934 ELSE year(born) END AS INTEGER) AS birth_year,
  CASE WHEN upper(trim(d.g)) IN ('M', '1') THEN 'M' WHEN upper(trim(d.g)) IN ('F', '2') THEN 'F' ELSE 'U' END AS gender,
  CASE WHEN regexp_full_match(trim(d.z), '[0-9]{5}') THEN substr(trim(d.z), 1, 3) ELSE '000' END AS zip3
FROM b
