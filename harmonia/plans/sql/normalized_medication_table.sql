-- An 11-digit NDC and a drug concept for each current order: local NDC first, then the dictionary's.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_med_id ORDER BY update_date DESC, fileid DESC) AS rn FROM med_orders) WHERE rn = 1
), l AS (
  SELECT *,
    CASE WHEN regexp_full_match(trim(ndc_code), '[0-9]{1,5}-[0-9]{1,4}-[0-9]{1,2}')
           THEN lpad(split_part(trim(ndc_code), '-', 1), 5, '0') || lpad(split_part(trim(ndc_code), '-', 2), 4, '0') || lpad(split_part(trim(ndc_code), '-', 3), 2, '0')
         WHEN regexp_full_match(trim(ndc_code), '[0-9]{11}') THEN trim(ndc_code)
         WHEN regexp_full_match(trim(ndc_code), '[0-9]{10}') THEN '0' || trim(ndc_code) END AS l0
  FROM cur
), l2 AS (SELECT *, CASE WHEN l0 <> '00000000000' THEN l0 END AS local_ndc FROM l),
med AS (SELECT groupid, local_code, min(cui) AS cui, arg_min(mapped_value, (cui IS NULL, cui)) AS pref FROM concept_map WHERE code_set = 'MED' GROUP BY ALL),
ndc AS (SELECT local_code, min(cui) AS cui FROM concept_map WHERE code_set = 'NDC' GROUP BY 1),
j AS (
  SELECT l2.*, med.cui AS med_cui, coalesce(l2.local_ndc, med.pref) AS ndc11,
    CASE WHEN l2.local_ndc IS NOT NULL THEN 'LOCAL' WHEN med.pref IS NOT NULL THEN 'DICTIONARY' END AS ndc_source
  FROM l2 LEFT JOIN med ON med.groupid = l2.groupid AND med.local_code = l2.medication_id
)
SELECT j.order_med_id, j.groupid, j.medication_id, j.ndc_code, j.ndc11, j.ndc_source, coalesce(j.med_cui, ndc.cui) AS drug_cui
FROM j LEFT JOIN ndc ON ndc.local_code = j.ndc11
