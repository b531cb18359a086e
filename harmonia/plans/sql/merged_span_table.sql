-- Consecutive spans of one provider merged when the next starts 0 or 1 day after the previous ends.
WITH rows AS (
  SELECT DISTINCT * FROM pcp_changes
  WHERE NOT coalesce(upper(trim(deleted_yn)) = 'Y', false) AND eff_date IS NOT NULL AND pcp_prov_id IS NOT NULL AND pcp_prov_id <> '-1'
    AND (term_date IS NULL OR term_date >= eff_date)
), m AS (
  SELECT *, lag(term_date) OVER w AS prev_end FROM rows
  WINDOW w AS (PARTITION BY groupid, client_ds_id, pat_id, pcp_prov_id ORDER BY eff_date, term_date NULLS LAST)
), f AS (
  SELECT *, CASE WHEN prev_end IS NOT NULL AND date_diff('day', prev_end, eff_date) BETWEEN 0 AND 1 THEN 0 ELSE 1 END AS new_span FROM m
), i AS (
  SELECT *, sum(new_span) OVER (PARTITION BY groupid, client_ds_id, pat_id, pcp_prov_id ORDER BY eff_date, term_date NULLS LAST
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS island FROM f
)
SELECT groupid, client_ds_id, pat_id AS patientid, pcp_prov_id AS providerid, min(eff_date) AS startdate,
  arg_max(term_date, (eff_date, term_date IS NULL, coalesce(term_date, DATE '0001-01-01'))) AS enddate
FROM i GROUP BY groupid, client_ds_id, pat_id, pcp_prov_id, island
