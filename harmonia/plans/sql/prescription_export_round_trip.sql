-- The prescription extract as read back from headerless pipe-delimited text (all fields as text).
WITH excl AS (
  SELECT DISTINCT m.order_med_id FROM med_orders m JOIN rule_lists r
    ON upper(r.entity) = 'RXORDER' AND r.column_name = 'ORDER_STATUS_C_EXCLUDE' AND r.groupid = m.groupid
   AND r.client_ds_id = m.client_ds_id AND trim(r.column_value) = trim(m.order_status_c)
), cur AS (
  SELECT *, coalesce(discon_time, end_date) AS stop FROM (SELECT *, row_number() OVER (PARTITION BY order_med_id ORDER BY update_date DESC, fileid DESC) AS rn FROM med_orders) WHERE rn = 1
    AND order_med_id NOT IN (SELECT order_med_id FROM excl)
), released AS (
  SELECT c.* FROM cur c WHERE NOT EXISTS (SELECT 1 FROM rule_lists r WHERE upper(r.entity) = 'RXORDER' AND r.column_name = 'RELEASE_PERMITTED'
                  AND upper(trim(r.column_value)) = 'N' AND r.groupid = c.groupid AND r.client_ds_id = c.client_ds_id)
), l AS (
  SELECT *,
    CASE WHEN regexp_full_match(trim(ndc_code), '[0-9]{1,5}-[0-9]{1,4}-[0-9]{1,2}')
           THEN lpad(split_part(trim(ndc_code), '-', 1), 5, '0') || lpad(split_part(trim(ndc_code), '-', 2), 4, '0') || lpad(split_part(trim(ndc_code), '-', 3), 2, '0')
         WHEN regexp_full_match(trim(ndc_code), '[0-9]{11}') THEN trim(ndc_code)
         WHEN regexp_full_match(trim(ndc_code), '[0-9]{10}') THEN '0' || trim(ndc_code) END AS l0
  FROM released
), med AS (SELECT groupid, local_code, min(cui) AS cui, arg_min(mapped_value, (cui IS NULL, cui)) AS pref FROM concept_map WHERE code_set = 'MED' GROUP BY ALL),
ndc AS (SELECT local_code, min(cui) AS cui FROM concept_map WHERE code_set = 'NDC' GROUP BY 1),
route AS (SELECT local_code, min(mapped_value) AS v FROM concept_map WHERE code_set = 'ROUTE' GROUP BY 1),
st AS (SELECT groupid, local_code, min(mapped_value) AS v FROM concept_map WHERE code_set = 'RX_STATUS' GROUP BY ALL),
j AS (
  SELECT l.*, med.cui AS med_cui, coalesce(CASE WHEN l.l0 <> '00000000000' THEN l.l0 END, med.pref) AS ndc11
  FROM l LEFT JOIN med ON med.groupid = l.groupid AND med.local_code = l.medication_id
), links AS (SELECT DISTINCT groupid, client_ds_id, patientid, grp_mpi FROM patient_xwalk),
ex AS (
  SELECT j.groupid, x.grp_mpi AS patient_token, sha256(CAST(j.order_med_id AS VARCHAR)) AS order_token,
    sha256(CAST(j.pat_enc_csn_id AS VARCHAR)) AS encounter_token, j.ndc11, coalesce(j.med_cui, ndc.cui) AS drug_cui,
    route.v AS route, st.v AS status_group, j.start_date AS startdate,
    CASE WHEN CAST(j.stop AS DATE) = DATE '2100-12-31' OR j.stop < j.start_date THEN NULL ELSE j.stop END AS stopdate,
    CASE WHEN regexp_matches(trim(regexp_replace(j.sig, '\r\n|\r|\n', ' ', 'g')), '(^|[^0-9])\(?[0-9]{3}[-. )]?[0-9]{3}[-. )]?[0-9]{4}([^0-9]|$)') THEN NULL
         ELSE trim(regexp_replace(j.sig, '\r\n|\r|\n', ' ', 'g')) END AS instructions
  FROM j LEFT JOIN ndc ON ndc.local_code = j.ndc11
  JOIN links x ON x.groupid = j.groupid AND x.client_ds_id = j.client_ds_id AND x.patientid = j.pat_id
  LEFT JOIN route ON route.local_code = lower(trim(upper(trim(j.route))))
  LEFT JOIN st ON st.groupid = j.groupid AND st.local_code = trim(j.order_status_c)
)
SELECT groupid, patient_token, order_token, encounter_token, ndc11, drug_cui, route, status_group,
  strftime(startdate, '%Y-%m-%d %H:%M:%S') AS startdate, strftime(stopdate, '%Y-%m-%d %H:%M:%S') AS stopdate,
  CASE WHEN instructions = '' THEN NULL ELSE instructions END AS instructions
FROM ex
