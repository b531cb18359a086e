-- Dated provider snapshots to spans; the first backdated to 1900-01-01, the last open.
WITH rows AS (
  SELECT DISTINCT * FROM pcp_changes
  WHERE NOT coalesce(upper(trim(deleted_yn)) = 'Y', false) AND eff_date IS NOT NULL AND pcp_prov_id IS NOT NULL AND pcp_prov_id <> '-1'
), d AS (
  SELECT groupid, client_ds_id, pat_id, eff_date, arg_max(pcp_prov_id, (update_date, fileid, pcp_prov_id)) AS prov
  FROM rows GROUP BY ALL
)
SELECT groupid, client_ds_id, pat_id AS patientid, prov AS providerid, eff_date AS snapshot_date,
  CASE WHEN row_number() OVER w = 1 THEN DATE '1900-01-01' ELSE eff_date END AS startdate,
  CAST(lead(eff_date) OVER w - INTERVAL 1 DAY AS DATE) AS enddate
FROM d WINDOW w AS (PARTITION BY groupid, client_ds_id, pat_id ORDER BY eff_date)
