-- Two-part vital measurements (feet and inches, pounds and ounces, weeks and days) as one standard number.
WITH cur AS (
  SELECT *, lower(trim(result_val)) AS t FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY updt_dt_tm DESC, fileid DESC) AS rn
                 FROM clinical_events WHERE event_class = 'VITAL') WHERE rn = 1
), shapes AS (
  SELECT *,
    CASE WHEN event_cd = 'V_HT' AND regexp_full_match(t, '([0-9]+(\.[0-9]+)?)\s*''\s*([0-9]+(\.[0-9]+)?)\s*"') THEN 'ht'
         WHEN event_cd = 'V_WT' AND regexp_full_match(t, '([0-9]+(\.[0-9]+)?)\s*lb\s*([0-9]+(\.[0-9]+)?)\s*oz') THEN 'wt'
         WHEN event_cd = 'V_GEST' AND regexp_full_match(t, '([0-9]+(\.[0-9]+)?)\s*w\s*([0-9]+(\.[0-9]+)?)\s*d') THEN 'gest' END AS shape
  FROM cur
), parts AS (
  SELECT *,
    TRY_CAST(regexp_extract(t, '^([0-9]+(\.[0-9]+)?)', 1) AS DECIMAL(20,6)) AS p1,
    TRY_CAST(regexp_extract(t, '([0-9]+(\.[0-9]+)?)\s*(("|oz|d))$', 1) AS DECIMAL(20,6)) AS p2,
    CASE shape WHEN 'ht' THEN 'ft' WHEN 'wt' THEN 'lb' ELSE 'w' END AS u1,
    CASE shape WHEN 'ht' THEN 'in' WHEN 'wt' THEN 'oz' ELSE 'd' END AS u2,
    CASE shape WHEN 'ht' THEN 'cm' WHEN 'wt' THEN 'kg' ELSE 'd' END AS std
  FROM shapes WHERE shape IS NOT NULL
), f AS (SELECT lower(trim(src_unit)) AS s, lower(trim(dest_unit)) AS d, min(conv_fact) AS f FROM unit_rules WHERE test_cui IS NULL GROUP BY ALL)
SELECT p.event_id, p.event_cd, p.result_val, p.std AS std_unit,
  CAST(round(p.p1 * f1.f, 5) + round(p.p2 * f2.f, 5) AS DECIMAL(38,10)) AS value
FROM parts p JOIN f f1 ON f1.s = p.u1 AND f1.d = p.std JOIN f f2 ON f2.s = p.u2 AND f2.d = p.std
