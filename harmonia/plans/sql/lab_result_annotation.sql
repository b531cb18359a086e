-- Comparator, unit written in the text and result class of each LAB result version.
SELECT event_id, updt_dt_tm, CASE regexp_extract(lower(trim(result_val)), '(less than or equal|greater than|less than|<=|>=|≤|≥|less|greater|<|>)', 1)
    WHEN 'less than or equal' THEN '<=' WHEN 'greater than' THEN '>' WHEN 'less than' THEN '<' WHEN '<=' THEN '<=' WHEN '>=' THEN '>='
    WHEN '≤' THEN '<=' WHEN '≥' THEN '>=' WHEN 'less' THEN '<' WHEN 'greater' THEN '>' WHEN '<' THEN '<' WHEN '>' THEN '>' END AS relativeindicator,
  coalesce(regexp_extract(lower(trim(result_val)), '(mg/dl|mmol/l|g/dl|u/l|meq/l|ng/ml|umol/l|µmol/l|mg/l|10\*3/ul|%)', 1), '') AS localunits_inferred,
  CASE WHEN lower(trim(result_val)) IS NULL OR lower(trim(result_val)) = '' THEN 'MISSING'
       WHEN contains(lower(trim(result_val)), 'neg') OR contains(lower(trim(result_val)), 'not detected') THEN 'NEGATIVE'
       WHEN contains(lower(trim(result_val)), 'pos') OR contains(lower(trim(result_val)), 'detected') THEN 'POSITIVE'
       WHEN contains(lower(trim(result_val)), 'moderate') THEN 'MODERATE'
       WHEN contains(lower(trim(result_val)), 'normal') THEN 'NORMAL' END AS resulttype
FROM (SELECT DISTINCT ON (event_id, updt_dt_tm) event_id, updt_dt_tm, result_val FROM clinical_events WHERE event_class = 'LAB') v
