-- Which visit_versions columns are entirely NULL on rows with encounter type 101.
WITH v AS (SELECT * FROM visit_versions WHERE enc_type_c = '101')
SELECT column_name, count_value > 0 AS kept FROM (
  UNPIVOT (SELECT COUNT(COLUMNS(*)) FROM v) ON COLUMNS(*) INTO NAME column_name VALUE count_value
)
