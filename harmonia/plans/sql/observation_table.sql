-- Vital signs from current versions, typed by the tenant's observation map; unmapped codes left out.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY updt_dt_tm DESC, fileid DESC) AS rn
                 FROM clinical_events WHERE event_class = 'VITAL') WHERE rn = 1 AND trim(result_status) NOT IN ('In Error', 'Canceled')
), obs AS (SELECT groupid, local_code, min({'cui': cui, 'unit': mapped_value}) AS o FROM concept_map WHERE code_set = 'OBS' AND groupid IS NOT NULL GROUP BY ALL)
SELECT c.event_id AS observationid, c.groupid, c.client_ds_id, c.person_id AS patientid, c.encntr_id AS encounterid, c.event_end_dt_tm AS obsdate,
  c.event_cd AS localcode, o.o.cui AS obstype, trim(c.result_val) AS localresult, trim(c.result_units) AS local_obs_unit, o.o.unit AS std_obs_unit
FROM cur c JOIN obs o ON o.groupid = c.groupid AND o.local_code = c.event_cd
WHERE trim(c.result_val) <> ''
