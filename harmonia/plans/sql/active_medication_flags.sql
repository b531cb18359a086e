-- Whether each current order is active on 2024-12-31.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_med_id ORDER BY update_date DESC, fileid DESC) AS rn FROM med_orders) WHERE rn = 1
), st AS (SELECT groupid, local_code, min(mapped_value) AS status_group FROM concept_map WHERE code_set = 'RX_STATUS' GROUP BY ALL)
SELECT c.order_med_id, c.groupid, c.order_status_c, s.status_group,
  CASE WHEN (c.discon_time IS NOT NULL AND c.discon_time <= TIMESTAMP '2024-12-31 00:00:00')
         OR (c.end_date IS NOT NULL AND c.end_date < TIMESTAMP '2024-12-31 00:00:00')
         OR s.status_group IN ('DISCONTINUED', 'COMPLETED') THEN 'N' ELSE 'Y' END AS active_flag
FROM cur c LEFT JOIN st s ON s.groupid = c.groupid AND s.local_code = trim(c.order_status_c)
