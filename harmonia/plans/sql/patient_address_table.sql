-- Newest version with a valid ZIP and another address part.
WITH q AS (
  SELECT *, row_number() OVER (PARTITION BY groupid, client_ds_id, pat_id ORDER BY updt_dt_tm DESC NULLS LAST, fileid DESC,
    trim(add_line_1) DESC NULLS LAST, trim(city) DESC NULLS LAST, upper(trim(state)) DESC NULLS LAST, trim(zip) DESC NULLS LAST) AS rn
  FROM person_versions
  WHERE regexp_full_match(trim(zip), '[0-9]{5}|[0-9]{9}|[0-9]{5}-[0-9]{4}')
    AND (coalesce(trim(add_line_1), '') <> '' OR coalesce(trim(city), '') <> '' OR coalesce(trim(state), '') <> '')
)
SELECT groupid, client_ds_id, pat_id AS patientid, updt_dt_tm AS address_date, trim(add_line_1) AS address_line1,
  trim(city) AS city, upper(trim(state)) AS state, substr(trim(zip), 1, 5) AS zipcode
FROM q WHERE rn = 1
