-- Provider-to-facility links from current encounters with first and last contact and encounter count.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY pat_enc_csn_id ORDER BY update_date DESC, fileid DESC) AS rn FROM visit_versions) WHERE rn = 1
)
SELECT groupid, trim(visit_prov_id) AS providerid, trim(department_id) AS facilityid, min(contact_date) AS first_seen,
  max(contact_date) AS last_seen, count(pat_enc_csn_id) AS encounter_count
FROM cur WHERE trim(visit_prov_id) <> '' AND trim(department_id) <> ''
GROUP BY ALL
