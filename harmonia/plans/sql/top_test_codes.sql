-- The ten most frequent test codes with counts, ties by code with NULL first.
SELECT CAST(row_number() OVER (ORDER BY row_count DESC, event_cd ASC NULLS FIRST) AS INTEGER) AS rank, event_cd, row_count
FROM (SELECT event_cd, count(*) AS row_count FROM clinical_events GROUP BY 1)
ORDER BY row_count DESC, event_cd ASC NULLS FIRST LIMIT 10
