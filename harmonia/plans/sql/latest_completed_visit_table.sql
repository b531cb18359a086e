-- Per encounter the newest completed version (filtered before ranking).
SELECT pat_enc_csn_id, pat_id, update_date, fileid, department_id FROM (
  SELECT *, row_number() OVER (PARTITION BY pat_enc_csn_id ORDER BY update_date DESC, fileid DESC) AS rn
  FROM visit_versions WHERE trim(appt_status_c) = '1'
) WHERE rn = 1
