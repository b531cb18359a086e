-- A drug code's NDC only when all its current orders agree on exactly one, with the shortest drug name.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_med_id ORDER BY update_date DESC, fileid DESC) AS rn FROM med_orders) WHERE rn = 1
), n AS (
  SELECT *, replace(trim(ndc_code), '-', '') AS raw_ndc, trim(med_name) AS nm FROM cur
), c AS (
  SELECT *, CASE WHEN raw_ndc <> '' AND NOT regexp_full_match(raw_ndc, '0+') THEN raw_ndc END AS ndc FROM n
)
SELECT groupid, medication_id, CASE WHEN count(DISTINCT ndc) = 1 THEN max(ndc) END AS ndc, count(DISTINCT ndc) AS ndc_count,
  arg_min(nm, (length(nm), nm)) FILTER (WHERE nm IS NOT NULL) AS med_name
FROM c GROUP BY ALL
