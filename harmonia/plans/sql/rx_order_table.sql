-- Current version of each medication order; orders ever in an excluded status dropped.
WITH excl AS (
  SELECT DISTINCT m.order_med_id FROM med_orders m JOIN rule_lists r
    ON upper(r.entity) = 'RXORDER' AND r.column_name = 'ORDER_STATUS_C_EXCLUDE' AND r.groupid = m.groupid
   AND r.client_ds_id = m.client_ds_id AND trim(r.column_value) = trim(m.order_status_c)
), cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_med_id ORDER BY update_date DESC, fileid DESC) AS rn FROM med_orders) WHERE rn = 1
), s AS (SELECT *, coalesce(discon_time, end_date) AS stop FROM cur WHERE order_med_id NOT IN (SELECT order_med_id FROM excl))
SELECT order_med_id AS rxid, groupid, client_ds_id, pat_id AS patientid, pat_enc_csn_id AS encounterid, medication_id AS localmedcode,
  trim(med_name) AS localdescription, trim(ndc_code) AS localndc, ordering_date AS issuedate, start_date AS startdate,
  CASE WHEN CAST(stop AS DATE) = DATE '2100-12-31' OR stop < start_date THEN NULL ELSE stop END AS stopdate,
  trim(dose) AS localdose, upper(trim(route)) AS localroute, trim(order_status_c) AS orderstatus
FROM s
