-- Latest well-formed home phone and email per patient.
WITH c AS (
  SELECT groupid, client_ds_id, pat_id, updt_dt_tm, fileid,
    CASE WHEN regexp_full_match(trim(home_ph_area), '[0-9]{1,3}') AND regexp_full_match(trim(home_ph_exch), '[0-9]{1,3}')
              AND regexp_full_match(trim(home_ph_num), '[0-9]{1,4}')
         THEN lpad(trim(home_ph_area), 3, '0') || '-' || lpad(trim(home_ph_exch), 3, '0') || '-' || lpad(trim(home_ph_num), 4, '0') END AS phone,
    CASE WHEN contains(trim(email), '@') THEN trim(email) END AS mail
  FROM person_versions
), p AS (
  SELECT groupid, client_ds_id, pat_id,
    arg_max(phone, (updt_dt_tm IS NOT NULL, coalesce(updt_dt_tm, TIMESTAMP '0001-01-01'), fileid, phone)) FILTER (WHERE phone IS NOT NULL) AS homephone,
    arg_max(mail, (updt_dt_tm IS NOT NULL, coalesce(updt_dt_tm, TIMESTAMP '0001-01-01'), fileid, mail)) FILTER (WHERE mail IS NOT NULL) AS personalemail
  FROM c GROUP BY ALL
)
SELECT groupid, client_ds_id, pat_id AS patientid, homephone, personalemail FROM p
WHERE homephone IS NOT NULL OR personalemail IS NOT NULL
