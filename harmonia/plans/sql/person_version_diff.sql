-- Distinct person rows found in one load window but not the other, both ways.
WITH l AS (SELECT * FROM person_versions WHERE fileid < 100400), r AS (SELECT * FROM person_versions WHERE fileid >= 100200)
SELECT 'left_only' AS side, * FROM (SELECT * FROM l EXCEPT SELECT * FROM r)
UNION ALL
SELECT 'right_only' AS side, * FROM (SELECT * FROM r EXCEPT SELECT * FROM l)
