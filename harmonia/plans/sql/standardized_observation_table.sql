-- Observation values standardized by their type's metadata: extract, convert, scale percents, bound, round.
WITH cur AS (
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
)
SELECT observationid, obstype, localresult, std_obs_unit, obsresult FROM std
