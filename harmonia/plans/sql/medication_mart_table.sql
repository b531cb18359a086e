-- Current medication orders per master patient with normalized NDC, drug concept and origin flags.
WITH excl AS (
  SELECT DISTINCT m.order_med_id FROM med_orders m JOIN rule_lists r
    ON upper(r.entity) = 'RXORDER' AND r.column_name = 'ORDER_STATUS_C_EXCLUDE' AND r.groupid = m.groupid
   AND r.client_ds_id = m.client_ds_id AND trim(r.column_value) = trim(m.order_status_c)
), cur AS (
  SELECT *, coalesce(discon_time, end_date) AS stop FROM (SELECT *, row_number() OVER (PARTITION BY order_med_id ORDER BY update_date DESC, fileid DESC) AS rn FROM med_orders) WHERE rn = 1
    AND order_med_id NOT IN (SELECT order_med_id FROM excl)
), l AS (
  SELECT *,
    CASE WHEN regexp_full_match(trim(ndc_code), '[0-9]{1,5}-[0-9]{1,4}-[0-9]{1,2}')
           THEN lpad(split_part(trim(ndc_code), '-', 1), 5, '0') || lpad(split_part(trim(ndc_code), '-', 2), 4, '0') || lpad(split_part(trim(ndc_code), '-', 3), 2, '0')
         WHEN regexp_full_match(trim(ndc_code), '[0-9]{11}') THEN trim(ndc_code)
         WHEN regexp_full_match(trim(ndc_code), '[0-9]{10}') THEN '0' || trim(ndc_code) END AS l0
  FROM cur
), med AS (SELECT groupid, local_code, min(cui) AS cui, arg_min(mapped_value, (cui IS NULL, cui)) AS pref FROM concept_map WHERE code_set = 'MED' GROUP BY ALL),
ndc AS (SELECT local_code, min(cui) AS cui FROM concept_map WHERE code_set = 'NDC' GROUP BY 1),
j AS (
  SELECT l.*, med.cui AS med_cui, coalesce(CASE WHEN l.l0 <> '00000000000' THEN l.l0 END, med.pref) AS ndc11
  FROM l LEFT JOIN med ON med.groupid = l.groupid AND med.local_code = l.medication_id
), links AS (SELECT DISTINCT groupid, client_ds_id, patientid, grp_mpi FROM patient_xwalk)
SELECT j.groupid, x.grp_mpi, j.order_med_id AS rxid, j.medication_id AS localmedcode, j.ndc11, coalesce(j.med_cui, ndc.cui) AS drug_cui,
  j.start_date AS startdate,
  CASE WHEN CAST(j.stop AS DATE) = DATE '2100-12-31' OR j.stop < j.start_date THEN NULL ELSE j.stop END AS stopdate,
  upper(trim(j.route)) AS localroute, 'Y' AS from_order, 'N' AS from_admin, 'N' AS from_reported
FROM j LEFT JOIN ndc ON ndc.local_code = j.ndc11
JOIN links x ON x.groupid = j.groupid AND x.client_ds_id = j.client_ds_id AND x.patientid = j.pat_id
