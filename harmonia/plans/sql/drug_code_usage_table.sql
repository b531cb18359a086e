-- Per tenant local drug code, current orders with and without a usable NDC.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_med_id ORDER BY update_date DESC, fileid DESC) AS rn FROM med_orders) WHERE rn = 1
), n AS (
  SELECT *, CASE WHEN regexp_full_match(trim(replace(ndc_code, '-', '')), '[0-9]{10,11}') AND NOT regexp_full_match(trim(replace(ndc_code, '-', '')), '0+')
                 THEN trim(replace(ndc_code, '-', '')) END AS ndc FROM cur
)
SELECT groupid, client_ds_id, medication_id AS localmedcode, count(ndc) AS orders_with_ndc, count(*) FILTER (WHERE ndc IS NULL) AS orders_without_ndc,
  count(*) AS total, count(DISTINCT ndc) AS distinct_ndcs
FROM n GROUP BY ALL
