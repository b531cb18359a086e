-- Labs and vital observations in one table per master patient.
WITH rules AS (
  SELECT lower(trim(src_unit)) AS s, lower(trim(dest_unit)) AS d, test_cui, min({'f': conv_fact, 'fn': coalesce(function_applied, '')}) AS r
  FROM unit_rules GROUP BY ALL
), tests AS (SELECT groupid, local_code, min({'cui': cui, 'std': mapped_value}) AS t FROM concept_map WHERE code_set = 'LAB' AND groupid IS NOT NULL GROUP BY ALL), lab AS (
  SELECT c.*, 
  CASE WHEN trim(c.result_val) IS NULL THEN NULL
       WHEN regexp_full_match(trim(c.result_val), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN
         CASE WHEN length(regexp_replace(trim(c.result_val), '^[+-]?0*', '')) <= 25 THEN TRY_CAST(trim(c.result_val) AS DECIMAL(38,10)) END
       ELSE (
         SELECT CASE WHEN NOT p.void AND NOT p.range_or_date AND p.num <> '' AND NOT p.blocked
                          AND length(regexp_replace(p.num, '^[+-]?0*', '')) <= 25 THEN TRY_CAST(p.num AS DECIMAL(38,10)) END
         FROM (
           SELECT q.void,
             regexp_matches(q.t, '[0-9]\s*-\s*[0-9.]') OR regexp_matches(q.t, '[0-9]{1,4}\s*[/-]\s*[0-9]{1,2}\s*[/-]\s*[0-9]{1,4}')
               OR regexp_matches(q.t, '[0-9]+/[0-9]+/[0-9]+') AS range_or_date,
             regexp_extract(q.t, '^(.*?)(-?(?:[0-9]+(?:\.[0-9]+)?|\.[0-9]+))(.*)$', 2) AS num,
             regexp_full_match(regexp_extract(regexp_extract(q.t, '^(.*?)(-?(?:[0-9]+(?:\.[0-9]+)?|\.[0-9]+))(.*)$', 1), '([a-z]+)\.?\s*$', 1),
                               'jan|feb|mar|apr|may|jun|jul|aug|sep|sept|oct|nov|dec|january|february|march|april|june|july|august|september|october|november|december|at|day')
             OR regexp_full_match(regexp_extract(regexp_extract(q.t, '^(.*?)(-?(?:[0-9]+(?:\.[0-9]+)?|\.[0-9]+))(.*)$', 3), '^\s*([a-z]+)', 1),
                               'jan|feb|mar|apr|may|jun|jul|aug|sep|sept|oct|nov|dec|january|february|march|april|june|july|august|september|october|november|december')
             OR regexp_matches(regexp_extract(q.t, '^(.*?)(-?(?:[0-9]+(?:\.[0-9]+)?|\.[0-9]+))(.*)$', 3), '^\s*[0-9]{4}([^0-9]|$)') AS blocked
           FROM (
             SELECT regexp_matches(lower(trim(c.result_val)), 'cancel|not done') AS void,
               CASE WHEN regexp_matches(trim(c.result_val), '[0-9]') THEN
                 regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
                   lower(trim(c.result_val)), '(call|reference range).*$', ''),
                   '([0-9]),([0-9])', '\1\2', 'g'),
                   '10\*[0-9]+/[a-zµ]+', ' ', 'g'),
                   '[0-9]+\++', ' ', 'g'),
                   '[<>=≤≥]', ' ', 'g')
               ELSE '' END AS t
           ) q
         ) p)
  END AS inferred FROM (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY updt_dt_tm DESC, fileid DESC) AS rn
                   FROM clinical_events WHERE event_class = 'LAB') WHERE rn = 1
  ) c
  WHERE NOT EXISTS (SELECT 1 FROM rule_lists r WHERE upper(r.entity) = 'LABRESULT' AND r.column_name = 'RESULT_STATUS_EXCLUDE'
                    AND r.groupid = c.groupid AND r.client_ds_id = c.client_ds_id AND trim(r.column_value) = trim(c.result_status))
    AND (c.result_status IS NULL OR trim(c.result_status) <> 'Canceled')
), units AS (SELECT local_code, min(cui) AS cui FROM concept_map WHERE code_set = 'UNIT' AND groupid IS NULL GROUP BY 1),
n AS (
  SELECT lab.*, t.t.cui AS tcui, t.t.std AS mappedunits, u.cui AS ucui, lower(trim(trim(lab.result_units))) AS ukey
  FROM lab LEFT JOIN tests t ON t.groupid = lab.groupid AND t.local_code = lab.event_cd
  LEFT JOIN units u ON u.local_code = lower(trim(trim(lab.result_units)))
), norm AS (
  SELECT n.*, coalesce(n.tcui, 'CH999990') AS test_cui,
    CASE WHEN n.ukey IS NULL OR n.ukey = '' THEN 'CH999999' ELSE coalesce(n.ucui, 'CH999990') END AS unit_cui,
    CASE WHEN n.inferred IS NULL OR n.mappedunits IS NULL THEN NULL
       WHEN lower(trim(trim(n.result_units))) = lower(trim(n.mappedunits)) THEN CAST(round(n.inferred, 2) AS DECIMAL(38,10))
       WHEN coalesce(sp.r, ge.r) IS NULL THEN NULL
       ELSE CAST(round((SELECT CASE WHEN x = 0 THEN x
                                   WHEN fn = 'LOG10' THEN CAST(round(log10(CAST(x AS DOUBLE)), 10) AS DECIMAL(38,11))
                                   WHEN fn = 'LOG2' THEN CAST(round(log2(CAST(x AS DOUBLE)), 10) AS DECIMAL(38,11))
                                   WHEN fn = 'F_TO_C' THEN (x - 32) * 5 / 9
                                   WHEN fn = 'F_TO_C_GE60' THEN CASE WHEN x >= 60 THEN (x - 32) * 5 / 9 ELSE x END
                                   ELSE x END
                        FROM (SELECT CAST(n.inferred AS DECIMAL(38,10)) * CAST(coalesce(sp.r, ge.r).f AS DECIMAL(20,8)) AS x,
                                     upper(trim(coalesce(sp.r, ge.r).fn)) AS fn)), 2) AS DECIMAL(38,10)) END AS normalizedvalue
  FROM n LEFT JOIN rules sp ON sp.s = lower(trim(trim(n.result_units))) AND sp.d = lower(trim(n.mappedunits)) AND sp.test_cui = n.tcui
LEFT JOIN rules ge ON ge.s = lower(trim(trim(n.result_units))) AND ge.d = lower(trim(n.mappedunits)) AND ge.test_cui IS NULL
), cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY updt_dt_tm DESC, fileid DESC) AS rn
                 FROM clinical_events WHERE event_class = 'VITAL') WHERE rn = 1 AND trim(result_status) NOT IN ('In Error', 'Canceled')
), types AS (SELECT groupid, local_code, min({'cui': cui, 'unit': mapped_value, 'meta': description}) AS o FROM concept_map WHERE code_set = 'OBS' AND groupid IS NOT NULL GROUP BY ALL),
obs AS (
  SELECT c.event_id AS observationid, c.groupid, c.client_ds_id, c.person_id AS patientid, c.event_end_dt_tm AS obsdate, c.event_cd AS localcode,
    t.o.cui AS obstype, trim(c.result_val) AS localresult, trim(c.result_units) AS local_obs_unit, t.o.unit AS std_obs_unit, t.o.meta AS meta,
    lower(trim(trim(c.result_val))) AS t
  FROM cur c JOIN types t ON t.groupid = c.groupid AND t.local_code = c.event_cd
  WHERE trim(c.result_val) <> ''
), f AS (SELECT lower(trim(src_unit)) AS s, lower(trim(dest_unit)) AS d, min(conv_fact) AS f FROM unit_rules WHERE test_cui IS NULL GROUP BY ALL),
orules AS (
  SELECT lower(trim(src_unit)) AS s, lower(trim(dest_unit)) AS d, test_cui, min({'f': conv_fact, 'fn': coalesce(function_applied, '')}) AS r
  FROM unit_rules GROUP BY ALL
), comp AS (
  SELECT o.*,
    CASE WHEN localcode = 'V_HT' AND regexp_full_match(t, '([0-9]+(\.[0-9]+)?)\s*''\s*([0-9]+(\.[0-9]+)?)\s*"') THEN 'ht'
         WHEN localcode = 'V_WT' AND regexp_full_match(t, '([0-9]+(\.[0-9]+)?)\s*lb\s*([0-9]+(\.[0-9]+)?)\s*oz') THEN 'wt'
         WHEN localcode = 'V_GEST' AND regexp_full_match(t, '([0-9]+(\.[0-9]+)?)\s*w\s*([0-9]+(\.[0-9]+)?)\s*d') THEN 'gest' END AS shape
  FROM obs o
), cv AS (
  SELECT c.*,
    CASE WHEN shape IS NOT NULL THEN
      round(TRY_CAST(regexp_extract(t, '^([0-9]+(\.[0-9]+)?)', 1) AS DECIMAL(20,6)) * f1.f, 5)
      + round(TRY_CAST(regexp_extract(t, '([0-9]+(\.[0-9]+)?)\s*(("|oz|d))$', 1) AS DECIMAL(20,6)) * f2.f, 5) END AS compound
  FROM comp c
  LEFT JOIN f f1 ON f1.s = CASE shape WHEN 'ht' THEN 'ft' WHEN 'wt' THEN 'lb' WHEN 'gest' THEN 'w' END
                AND f1.d = CASE shape WHEN 'ht' THEN 'cm' WHEN 'wt' THEN 'kg' WHEN 'gest' THEN 'd' END
  LEFT JOIN f f2 ON f2.s = CASE shape WHEN 'ht' THEN 'in' WHEN 'wt' THEN 'oz' WHEN 'gest' THEN 'd' END
                AND f2.d = CASE shape WHEN 'ht' THEN 'cm' WHEN 'wt' THEN 'kg' WHEN 'gest' THEN 'd' END
), rawv AS (
  SELECT *,
    CASE WHEN compound IS NOT NULL THEN CAST(compound AS DECIMAL(38,10))
         WHEN localcode = 'V_PAIN' AND regexp_full_match(t, '([0-9]+(\.[0-9]+)?)\s*-\s*([0-9]+(\.[0-9]+)?)')
           THEN TRY_CAST(regexp_extract(t, '^([0-9]+(\.[0-9]+)?)\s*-\s*([0-9]+(\.[0-9]+)?)$', 3) AS DECIMAL(38,10))
         WHEN regexp_extract(t, '(-?[0-9]+(\.[0-9]+)?|\.[0-9]+)', 1) <> '' THEN TRY_CAST(regexp_extract(t, '(-?[0-9]+(\.[0-9]+)?|\.[0-9]+)', 1) AS DECIMAL(38,10))
    END AS v0
  FROM cv
), sp AS (
  SELECT *, CASE WHEN localcode = 'V_SPO2' AND v0 <= 1 THEN v0 * 100 ELSE v0 END AS v1,
    lower(trim(local_obs_unit)) AS u, lower(trim(std_obs_unit)) AS su,
    TRY_CAST(split_part(meta, '|', 2) AS DECIMAL(20,6)) AS lo, TRY_CAST(split_part(meta, '|', 3) AS DECIMAL(20,6)) AS hi,
    TRY_CAST(split_part(meta, '|', 4) AS INTEGER) AS places
  FROM rawv
), conv AS (
  SELECT s.*,
    CASE WHEN s.compound IS NOT NULL OR s.u IS NULL OR s.u = '' OR s.u = s.su THEN CAST(s.v1 AS DECIMAL(38,10))
         WHEN coalesce(rs.r, rg.r) IS NOT NULL THEN (
           SELECT CAST(CASE WHEN x IS NULL THEN NULL WHEN x = 0 THEN x
                            WHEN fn = 'LOG10' THEN round(log10(CAST(x AS DOUBLE)), 10)
                            WHEN fn = 'LOG2' THEN round(log2(CAST(x AS DOUBLE)), 10)
                            WHEN fn = 'F_TO_C' THEN (x - 32) * 5 / 9
                            WHEN fn = 'F_TO_C_GE60' THEN CASE WHEN x >= 60 THEN (x - 32) * 5 / 9 ELSE x END
                            ELSE x END AS DECIMAL(38,10))
           FROM (SELECT CAST(s.v1 AS DECIMAL(28,10)) * CAST(coalesce(rs.r, rg.r).f AS DECIMAL(16,8)) AS x, upper(trim(coalesce(rs.r, rg.r).fn)) AS fn))
    END AS v2
  FROM sp s
  LEFT JOIN orules rs ON rs.s = s.u AND rs.d = s.su AND rs.test_cui = s.obstype
  LEFT JOIN orules rg ON rg.s = s.u AND rg.d = s.su AND rg.test_cui IS NULL
), std AS (
  SELECT *, CAST(CASE WHEN v2 >= lo AND v2 <= hi THEN
      CASE places WHEN 0 THEN CAST(round(v2, 0) AS DECIMAL(38,10)) WHEN 1 THEN CAST(round(v2, 1) AS DECIMAL(38,10)) WHEN 2 THEN CAST(round(v2, 2) AS DECIMAL(38,10)) WHEN 3 THEN CAST(round(v2, 3) AS DECIMAL(38,10))
                       WHEN 4 THEN CAST(round(v2, 4) AS DECIMAL(38,10)) WHEN 5 THEN CAST(round(v2, 5) AS DECIMAL(38,10)) WHEN 6 THEN CAST(round(v2, 6) AS DECIMAL(38,10)) ELSE v2 END END AS DECIMAL(38,10)) AS obsresult
  FROM conv
), links AS (SELECT DISTINCT groupid, client_ds_id, patientid, grp_mpi FROM patient_xwalk),
u AS (
  SELECT groupid, client_ds_id, person_id AS patientid, 'LAB' AS source, event_id AS resultid, event_end_dt_tm AS assessment_date,
    test_cui AS assessment_code, substr(trim(result_val), 1, 100) AS assessment_text, inferred AS numeric_value,
    CASE WHEN contains(lower(trim(result_val)), 'neg') OR contains(lower(trim(result_val)), 'not detected') THEN 'NEGATIVE'
         WHEN contains(lower(trim(result_val)), 'pos') OR contains(lower(trim(result_val)), 'detected') THEN 'POSITIVE'
         WHEN contains(lower(trim(result_val)), 'moderate') THEN 'MODERATE'
         WHEN contains(lower(trim(result_val)), 'normal') AND NOT (lower(trim(result_val)) IS NULL OR lower(trim(result_val)) = '') THEN 'NORMAL' END AS qualitative_value
  FROM norm
  UNION ALL
  SELECT groupid, client_ds_id, patientid, 'OBS', observationid, obsdate, obstype, substr(localresult, 1, 100), obsresult, NULL FROM std
)
SELECT u.groupid, l.grp_mpi, u.source, u.resultid, u.assessment_date, u.assessment_code, u.assessment_text,
  CAST(u.numeric_value AS DECIMAL(38,10)) AS numeric_value, u.qualitative_value
FROM u JOIN links l ON l.groupid = u.groupid AND l.client_ds_id = u.client_ds_id AND l.patientid = u.patientid
