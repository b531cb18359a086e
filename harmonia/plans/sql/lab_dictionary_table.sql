-- One row per tenant and local lab code seen on current results, with usage, units and test concept.
WITH lab AS (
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
),
pu AS (
  SELECT groupid, event_cd, lower(trim(trim(result_units))) AS unit, count(*) AS n, count(inferred) AS numeric
  FROM lab GROUP BY ALL
), pc AS (
  SELECT groupid, event_cd, sum(n) AS result_count, sum(numeric) AS numeric_count, count(unit) AS unit_count,
    arg_max(unit, (n, unit)) FILTER (WHERE unit IS NOT NULL) AS common_unit
  FROM pu GROUP BY ALL
), tests AS (SELECT groupid, local_code, min({'cui': cui, 'std': mapped_value}) AS t FROM concept_map WHERE code_set = 'LAB' AND groupid IS NOT NULL GROUP BY ALL)
SELECT pc.groupid, pc.event_cd AS localcode, coalesce(t.t.cui, 'CH999990') AS test_cui, t.t.std AS std_unit,
  CAST(result_count AS BIGINT) AS result_count, CAST(numeric_count AS BIGINT) AS numeric_count, unit_count, common_unit
FROM pc LEFT JOIN tests t ON t.groupid = pc.groupid AND t.local_code = pc.event_cd
