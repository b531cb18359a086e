-- Per column of person_versions: non-null count, distinct count, values seen once and the five most common values.
WITH long AS (
  SELECT 'pat_id' AS column_name, CAST(pat_id AS VARCHAR) AS value FROM person_versions
  UNION ALL
  SELECT 'groupid' AS column_name, CAST(groupid AS VARCHAR) AS value FROM person_versions
  UNION ALL
  SELECT 'client_ds_id' AS column_name, CAST(client_ds_id AS VARCHAR) AS value FROM person_versions
  UNION ALL
  SELECT 'fileid' AS column_name, CAST(fileid AS VARCHAR) AS value FROM person_versions
  UNION ALL
  SELECT 'updt_dt_tm' AS column_name, CASE WHEN updt_dt_tm IS NULL THEN NULL WHEN microsecond(updt_dt_tm) % 1000000 = 0 THEN strftime(updt_dt_tm, '%Y-%m-%d %H:%M:%S') ELSE strftime(updt_dt_tm, '%Y-%m-%d %H:%M:%S') || '.' || lpad(CAST(microsecond(updt_dt_tm) % 1000000 AS VARCHAR), 6, '0') END AS value FROM person_versions
  UNION ALL
  SELECT 'pat_mrn_id' AS column_name, CAST(pat_mrn_id AS VARCHAR) AS value FROM person_versions
  UNION ALL
  SELECT 'name_last' AS column_name, CAST(name_last AS VARCHAR) AS value FROM person_versions
  UNION ALL
  SELECT 'name_first' AS column_name, CAST(name_first AS VARCHAR) AS value FROM person_versions
  UNION ALL
  SELECT 'name_full_formatted' AS column_name, CAST(name_full_formatted AS VARCHAR) AS value FROM person_versions
  UNION ALL
  SELECT 'birth_dt_tm' AS column_name, CASE WHEN birth_dt_tm IS NULL THEN NULL WHEN microsecond(birth_dt_tm) % 1000000 = 0 THEN strftime(birth_dt_tm, '%Y-%m-%d %H:%M:%S') ELSE strftime(birth_dt_tm, '%Y-%m-%d %H:%M:%S') || '.' || lpad(CAST(microsecond(birth_dt_tm) % 1000000 AS VARCHAR), 6, '0') END AS value FROM person_versions
  UNION ALL
  SELECT 'deceased_dt_tm' AS column_name, CASE WHEN deceased_dt_tm IS NULL THEN NULL WHEN microsecond(deceased_dt_tm) % 1000000 = 0 THEN strftime(deceased_dt_tm, '%Y-%m-%d %H:%M:%S') ELSE strftime(deceased_dt_tm, '%Y-%m-%d %H:%M:%S') || '.' || lpad(CAST(microsecond(deceased_dt_tm) % 1000000 AS VARCHAR), 6, '0') END AS value FROM person_versions
  UNION ALL
  SELECT 'sex_cd' AS column_name, CAST(sex_cd AS VARCHAR) AS value FROM person_versions
  UNION ALL
  SELECT 'race_cd' AS column_name, CAST(race_cd AS VARCHAR) AS value FROM person_versions
  UNION ALL
  SELECT 'ethnic_cd' AS column_name, CAST(ethnic_cd AS VARCHAR) AS value FROM person_versions
  UNION ALL
  SELECT 'language_cd' AS column_name, CAST(language_cd AS VARCHAR) AS value FROM person_versions
  UNION ALL
  SELECT 'marital_cd' AS column_name, CAST(marital_cd AS VARCHAR) AS value FROM person_versions
  UNION ALL
  SELECT 'ssn' AS column_name, CAST(ssn AS VARCHAR) AS value FROM person_versions
  UNION ALL
  SELECT 'add_line_1' AS column_name, CAST(add_line_1 AS VARCHAR) AS value FROM person_versions
  UNION ALL
  SELECT 'city' AS column_name, CAST(city AS VARCHAR) AS value FROM person_versions
  UNION ALL
  SELECT 'state' AS column_name, CAST(state AS VARCHAR) AS value FROM person_versions
  UNION ALL
  SELECT 'zip' AS column_name, CAST(zip AS VARCHAR) AS value FROM person_versions
  UNION ALL
  SELECT 'home_ph_area' AS column_name, CAST(home_ph_area AS VARCHAR) AS value FROM person_versions
  UNION ALL
  SELECT 'home_ph_exch' AS column_name, CAST(home_ph_exch AS VARCHAR) AS value FROM person_versions
  UNION ALL
  SELECT 'home_ph_num' AS column_name, CAST(home_ph_num AS VARCHAR) AS value FROM person_versions
  UNION ALL
  SELECT 'email' AS column_name, CAST(email AS VARCHAR) AS value FROM person_versions
  UNION ALL
  SELECT 'active_ind' AS column_name, CAST(active_ind AS VARCHAR) AS value FROM person_versions
  UNION ALL
  SELECT 'test_yn' AS column_name, CAST(test_yn AS VARCHAR) AS value FROM person_versions
), counts AS (SELECT column_name, value, count(*) AS n FROM long GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value ASC NULLS FIRST) AS rk FROM counts)
SELECT column_name,
  sum(CASE WHEN value IS NOT NULL THEN n ELSE 0 END) AS non_null,
  count(value) AS distinct_values,
  count(*) FILTER (WHERE value IS NOT NULL AND n = 1) AS singletons,
  list(value ORDER BY rk) FILTER (WHERE rk <= 5) AS top5
FROM ranked GROUP BY column_name
