-- One row per tenant and department seen on any visit version.
SELECT groupid, trim(department_id) AS facilityid, min(contact_date) AS first_seen, max(contact_date) AS last_seen,
  count(DISTINCT pat_enc_csn_id) AS encounter_count
FROM visit_versions WHERE trim(department_id) IS NOT NULL AND trim(department_id) <> ''
GROUP BY ALL
