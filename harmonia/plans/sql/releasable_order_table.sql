-- Current orders not barred by tenant release rules and not for drugs without a releasable NDC.
WITH excl AS (
  SELECT DISTINCT m.order_med_id FROM med_orders m JOIN rule_lists r
    ON upper(r.entity) = 'RXORDER' AND r.column_name = 'ORDER_STATUS_C_EXCLUDE' AND r.groupid = m.groupid
   AND r.client_ds_id = m.client_ds_id AND trim(r.column_value) = trim(m.order_status_c)
), cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_med_id ORDER BY update_date DESC, fileid DESC) AS rn FROM med_orders) WHERE rn = 1
    AND order_med_id NOT IN (SELECT order_med_id FROM excl)
)
SELECT c.order_med_id AS rxid, c.groupid, c.client_ds_id, c.pat_id AS patientid, c.medication_id AS localmedcode, c.ordering_date AS issuedate,
  trim(c.order_status_c) AS orderstatus
FROM cur c
WHERE NOT EXISTS (SELECT 1 FROM rule_lists r WHERE upper(r.entity) = 'RXORDER' AND r.column_name = 'RELEASE_PERMITTED'
                  AND upper(trim(r.column_value)) = 'N' AND r.groupid = c.groupid AND r.client_ds_id = c.client_ds_id)
  AND NOT EXISTS (SELECT 1 FROM concept_map m WHERE m.code_set = 'MED' AND m.groupid = c.groupid AND m.local_code = c.medication_id
                  AND m.mapped_value IS NULL)
