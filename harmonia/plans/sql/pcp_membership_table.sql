-- CURRENT, PAST or NEVER in a primary-care relationship on 2024-12-31, per patient.
WITH rows AS (
  SELECT DISTINCT * FROM pcp_changes
  WHERE NOT coalesce(upper(trim(deleted_yn)) = 'Y', false) AND eff_date IS NOT NULL AND pcp_prov_id IS NOT NULL
), o AS (
  SELECT *, lag(pcp_prov_id) OVER (PARTITION BY groupid, client_ds_id, pat_id ORDER BY eff_date, update_date, fileid, pcp_prov_id) AS prev FROM rows
), starts AS (
  SELECT *, lead(eff_date) OVER (PARTITION BY groupid, client_ds_id, pat_id ORDER BY eff_date, update_date, fileid, pcp_prov_id) AS nxt
  FROM o WHERE prev IS NULL OR prev <> pcp_prov_id
), spans AS (
  SELECT groupid, client_ds_id, pat_id, eff_date AS s,
    CASE WHEN nxt IS NULL THEN NULL WHEN nxt = eff_date THEN nxt ELSE CAST(nxt - INTERVAL 1 DAY AS DATE) END AS e
  FROM starts WHERE pcp_prov_id <> '-1'
), agg AS (
  SELECT groupid, client_ds_id, pat_id,
    max(CASE WHEN s <= DATE '2024-12-31' AND (e IS NULL OR e >= DATE '2024-12-31') THEN 1 ELSE 0 END) AS cur,
    max(CASE WHEN s <= DATE '2024-12-31' THEN 1 ELSE 0 END) AS past, min(s) AS first_start
  FROM spans GROUP BY ALL
), people AS (SELECT DISTINCT groupid, client_ds_id, pat_id FROM person_versions)
SELECT p.groupid, p.client_ds_id, p.pat_id AS patientid,
  CASE WHEN a.cur = 1 THEN 'CURRENT' WHEN a.past = 1 THEN 'PAST' ELSE 'NEVER' END AS status,
  CASE WHEN a.cur = 1 OR a.past = 1 THEN a.first_start END AS first_start
FROM people p LEFT JOIN agg a ON a.groupid = p.groupid AND a.client_ds_id = p.client_ds_id AND a.pat_id = p.pat_id
