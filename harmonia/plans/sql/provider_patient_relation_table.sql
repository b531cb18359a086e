-- Primary-care spans: runs of one provider collapsed, provider -1 closing a relationship.
WITH rows AS (
  SELECT DISTINCT c.* FROM pcp_changes c
  WHERE NOT coalesce(upper(trim(deleted_yn)) = 'Y', false) AND eff_date IS NOT NULL AND pcp_prov_id IS NOT NULL
    AND EXISTS (SELECT 1 FROM rule_lists r WHERE upper(r.entity) = 'PROVIDERPATIENTRELATION' AND r.column_name = 'PCP_TYPE_C_INCLUDE'
                AND r.groupid = c.groupid AND r.client_ds_id = c.client_ds_id AND trim(r.column_value) = trim(c.pcp_type_c))
), o AS (
  SELECT *, lag(pcp_prov_id) OVER w AS prev FROM rows
  WINDOW w AS (PARTITION BY groupid, client_ds_id, pat_id ORDER BY eff_date, update_date, fileid, pcp_prov_id)
), starts AS (
  SELECT *, lead(eff_date) OVER (PARTITION BY groupid, client_ds_id, pat_id ORDER BY eff_date, update_date, fileid, pcp_prov_id) AS nxt
  FROM o WHERE prev IS NULL OR prev <> pcp_prov_id
)
SELECT groupid, client_ds_id, pat_id AS patientid, pcp_prov_id AS providerid, eff_date AS startdate,
  CASE WHEN nxt IS NULL THEN NULL WHEN nxt = eff_date THEN nxt ELSE CAST(nxt - INTERVAL 1 DAY AS DATE) END AS enddate,
  pcp_type_c AS localrelshipcode
FROM starts WHERE pcp_prov_id <> '-1'
