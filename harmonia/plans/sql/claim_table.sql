-- Charge lines net of reversals, summed per service line onto the last-posted transaction.
WITH tx AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY tx_id) AS k FROM charge_lines) WHERE k = 1),
rev AS (SELECT DISTINCT orig_rev_tx_id AS tx_id FROM tx WHERE orig_rev_tx_id IS NOT NULL),
kept AS (
  SELECT t.*, upper(trim(proc_code)) AS cpt FROM tx t
  WHERE orig_rev_tx_id IS NULL AND tx_id NOT IN (SELECT tx_id FROM rev)
    AND EXISTS (SELECT 1 FROM rule_lists r WHERE upper(r.entity) = 'CLAIM' AND r.column_name = 'TX_TYPE_C_INCLUDE'
                AND r.groupid = t.groupid AND r.client_ds_id = t.client_ds_id AND trim(r.column_value) = trim(t.tx_type_c))
), lines AS (
  SELECT groupid, client_ds_id, hsp_account_id, pat_id, cpt, service_date,
    sum(quantity) AS quantity, sum(tx_amount) AS localchargeamount, sum(cost) AS localcost,
    arg_max(tx_id, (post_date, tx_id)) AS last_tx,
    arg_max(pat_enc_csn_id, (post_date, tx_id)) AS last_csn,
    arg_max(modifiers, (post_date, tx_id)) AS last_mods
  FROM kept GROUP BY groupid, client_ds_id, hsp_account_id, pat_id, cpt, service_date
), m AS (
  SELECT *, list_filter(list_transform(string_split(last_mods, ','), lambda x: trim(x)), lambda x: x <> '') AS mods FROM lines
)
SELECT groupid, client_ds_id, CAST(last_tx AS VARCHAR) AS claimid, pat_id AS patientid, CAST(last_csn AS VARCHAR) AS encounterid,
  service_date AS servicedate, cpt AS localcpt, mods[1] AS localcptmod1, mods[2] AS localcptmod2, mods[3] AS localcptmod3, mods[4] AS localcptmod4,
  CAST(quantity AS DECIMAL(38,2)) AS quantity, CAST(localchargeamount AS DECIMAL(38,2)) AS localchargeamount, CAST(localcost AS DECIMAL(38,2)) AS localcost
FROM m
