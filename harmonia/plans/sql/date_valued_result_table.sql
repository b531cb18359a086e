WITH e AS (
  SELECT *, split_part(trim(result_val), ' ', 1) AS t FROM clinical_events WHERE event_class = 'LAB'
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY updt_dt_tm DESC, fileid DESC) = 1
), d AS (
  SELECT *, CASE WHEN regexp_full_match(t, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_strptime(t, '%Y/%m/%d') WHEN regexp_full_match(t, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(t, '%m/%d/%Y')
    WHEN regexp_full_match(t, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}') THEN try_strptime(t, '%m/%d/%y') END::DATE AS result_date
  FROM e
)
SELECT event_id AS labresultid, groupid, person_id AS patientid, event_cd AS localcode, result_val AS localresult, result_date FROM d WHERE result_date IS NOT NULL
