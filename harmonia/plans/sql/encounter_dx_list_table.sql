-- Per encounter its distinct diagnosis codes, sorted and joined, with the primary-slot code.
WITH c AS (
  SELECT pat_enc_csn_id, replace(upper(trim(dx_code)), '.', '') AS code, line FROM dx_events WHERE pat_enc_csn_id IS NOT NULL
)
SELECT pat_enc_csn_id, string_agg(DISTINCT code, ',' ORDER BY code COLLATE "C") AS dx_list, count(DISTINCT code) AS dx_count,
  min(CASE WHEN line = 1 THEN code END) AS primary_code
FROM c WHERE code IS NOT NULL AND code <> '' GROUP BY 1
