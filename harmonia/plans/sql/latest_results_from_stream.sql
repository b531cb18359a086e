-- The current version of every clinical result: latest update time, then largest file id.
SELECT event_id, person_id, encntr_id, event_cd, result_val, result_units, result_status, event_end_dt_tm, updt_dt_tm, fileid
FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY updt_dt_tm DESC, fileid DESC) AS rn FROM clinical_events)
WHERE rn = 1
