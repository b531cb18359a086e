WITH a AS (
  SELECT * FROM patient_records WHERE record_type = 'ANSWER' QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY update_date DESC NULLS LAST, fileid DESC NULLS LAST) = 1
), known AS (
  SELECT *,
    (SELECT min(cui) FROM code_values v WHERE v.code_set = 'SMOKING_STATUS' AND v.groupid = a.groupid AND v.code_value = a.answer_text) AS c0,
    (SELECT min(cui) FROM code_values v WHERE v.code_set = 'SMOKING_CESSATION' AND v.groupid = a.groupid AND v.code_value = a.answer_text) AS c1,
    (SELECT min(cui) FROM code_values v WHERE v.code_set = 'TOBACCO_USE' AND v.groupid = a.groupid AND v.code_value = a.answer_text) AS c2,
    (SELECT min(cui) FROM code_values v WHERE v.code_set = 'ALCOHOL' AND v.groupid = a.groupid AND v.code_value = a.answer_text) AS c3,
    (SELECT min(cui) FROM code_values v WHERE v.code_set = 'EXERCISE' AND v.groupid = a.groupid AND v.code_value = a.answer_text) AS c4
  FROM a WHERE answer_text IS NOT NULL
)
SELECT record_id AS answer_id, groupid, client_ds_id, pat_id AS patientid, pat_enc_csn_id AS encounterid, answer_time AS assessment_date, left(answer_text, 100) AS text_value,
  CASE WHEN c0 IS NOT NULL THEN 'SMOKING_STATUS' WHEN c1 IS NOT NULL THEN 'SMOKING_CESSATION' WHEN c2 IS NOT NULL THEN 'TOBACCO_USE' WHEN c3 IS NOT NULL THEN 'ALCOHOL' WHEN c4 IS NOT NULL THEN 'EXERCISE' END AS vocabulary,
  coalesce(c0, c1, c2, c3, c4) AS qualitative_value
FROM known
