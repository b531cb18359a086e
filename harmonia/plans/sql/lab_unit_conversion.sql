-- Current LAB result values converted to each test's standard unit.
WITH rules AS (
  SELECT lower(trim(src_unit)) AS s, lower(trim(dest_unit)) AS d, test_cui, min({'f': conv_fact, 'fn': coalesce(function_applied, '')}) AS r
  FROM unit_rules GROUP BY ALL
), tests AS (SELECT groupid, local_code, min({'cui': cui, 'std': mapped_value}) AS t FROM concept_map WHERE code_set = 'LAB' AND groupid IS NOT NULL GROUP BY ALL), cur AS (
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
  END AS value FROM (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY updt_dt_tm DESC, fileid DESC) AS rn
                   FROM clinical_events WHERE event_class = 'LAB') WHERE rn = 1) c
), j AS (
  SELECT cur.event_id, t.t.cui AS test_cui, lower(trim(cur.result_units)) AS local_unit, t.t.std AS std_unit, cur.value
  FROM cur LEFT JOIN tests t ON t.groupid = cur.groupid AND t.local_code = cur.event_cd
)
SELECT j.event_id, j.test_cui, j.local_unit, j.std_unit, j.value, CASE WHEN j.value IS NULL OR j.std_unit IS NULL THEN NULL
       WHEN lower(trim(j.local_unit)) = lower(trim(j.std_unit)) THEN CAST(round(j.value, 2) AS DECIMAL(38,10))
       WHEN coalesce(sp.r, ge.r) IS NULL THEN NULL
       ELSE CAST(round((SELECT CASE WHEN x = 0 THEN x
                                   WHEN fn = 'LOG10' THEN CAST(round(log10(CAST(x AS DOUBLE)), 10) AS DECIMAL(38,11))
                                   WHEN fn = 'LOG2' THEN CAST(round(log2(CAST(x AS DOUBLE)), 10) AS DECIMAL(38,11))
                                   WHEN fn = 'F_TO_C' THEN (x - 32) * 5 / 9
                                   WHEN fn = 'F_TO_C_GE60' THEN CASE WHEN x >= 60 THEN (x - 32) * 5 / 9 ELSE x END
                                   ELSE x END
                        FROM (SELECT CAST(j.value AS DECIMAL(38,10)) * CAST(coalesce(sp.r, ge.r).f AS DECIMAL(20,8)) AS x,
                                     upper(trim(coalesce(sp.r, ge.r).fn)) AS fn)), 2) AS DECIMAL(38,10)) END AS converted
FROM j LEFT JOIN rules sp ON sp.s = lower(trim(j.local_unit)) AND sp.d = lower(trim(j.std_unit)) AND sp.test_cui = j.test_cui
LEFT JOIN rules ge ON ge.s = lower(trim(j.local_unit)) AND ge.d = lower(trim(j.std_unit)) AND ge.test_cui IS NULL
