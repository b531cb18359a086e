-- Current medication orders with the smallest master id in place of the local patient id.
WITH excl AS (
  SELECT DISTINCT m.order_med_id FROM med_orders m JOIN rule_lists r
    ON upper(r.entity) = 'RXORDER' AND r.column_name = 'ORDER_STATUS_C_EXCLUDE' AND r.groupid = m.groupid
   AND r.client_ds_id = m.client_ds_id AND trim(r.column_value) = trim(m.order_status_c)
), cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_med_id ORDER BY update_date DESC, fileid DESC) AS rn FROM med_orders) WHERE rn = 1
    AND order_med_id NOT IN (SELECT order_med_id FROM excl)
), x AS (SELECT groupid, client_ds_id, patientid, min(grp_mpi) AS grp_mpi FROM patient_xwalk GROUP BY ALL)
SELECT c.order_med_id AS rxid, c.groupid, x.grp_mpi, c.medication_id AS localmedcode, c.ordering_date AS issuedate
FROM cur c LEFT JOIN x ON x.groupid = c.groupid AND x.client_ds_id = c.client_ds_id AND x.patientid = c.pat_id
