WITH e AS (
  SELECT * FROM clinical_events WHERE event_class = 'LAB' QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY updt_dt_tm DESC, fileid DESC) = 1
), p AS (
  SELECT groupid, parent_event_id, event_end_dt_tm FROM e WHERE event_end_dt_tm IS NOT NULL AND parent_event_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY groupid, parent_event_id ORDER BY updt_dt_tm DESC, event_end_dt_tm DESC) = 1
)
SELECT event_id AS labresultid, e.groupid, person_id AS patientid, e.parent_event_id AS panelid, event_cd AS localcode, coalesce(e.event_end_dt_tm, p.event_end_dt_tm) AS datecollected,
  CASE WHEN e.event_end_dt_tm IS NOT NULL THEN 'OWN' WHEN p.event_end_dt_tm IS NOT NULL THEN 'PANEL' END AS dated_by
FROM e LEFT JOIN p ON p.groupid = e.groupid AND p.parent_event_id = e.parent_event_id
