WITH f AS (
  SELECT DISTINCT fileid, nullif(regexp_extract(value, '(17\.3|4\.0|3\.11)_[0-9]{14}_[0-9]{1,5}'), '') AS package FROM load_params WHERE parameter = 'LOADED'
), c AS (
  SELECT fileid, context_id, nullif(regexp_extract(min(value) FILTER (parameter = 'FILENAME'), '(17\.3|4\.0|3\.11)_[0-9]{14}_[0-9]{1,5}'), '') AS package,
    min(value) FILTER (parameter = 'FROMDATE') AS f, min(value) FILTER (parameter = 'TODATE') AS t, min(value) FILTER (parameter = 'ASOFDATE') AS a
  FROM load_params WHERE parameter <> 'LOADED' GROUP BY ALL
), d AS (
  SELECT package, CASE WHEN length(f) = 10 THEN CAST(try_strptime(f, '%m/%d/%Y') AS DATE) END AS f, CASE WHEN length(t) = 10 THEN CAST(try_strptime(t, '%m/%d/%Y') AS DATE) END AS t,
    CASE WHEN length(a) = 10 THEN CAST(try_strptime(a, '%m/%d/%Y') AS DATE) END AS a
  FROM c
)
SELECT fileid, max(CASE WHEN d.f >= DATE '2000-01-01' THEN d.f WHEN d.t < DATE '2025-01-30' THEN d.t ELSE d.a END) AS filedate
FROM f JOIN d USING (package) GROUP BY fileid
