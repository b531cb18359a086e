WITH rx_period AS (SELECT DISTINCT * FROM rx_claims WHERE fileid BETWEEN 800300 AND 800312), claims AS (
-- Paid pharmacy claims with decoded fill dates, parsed amounts, drug on the fill date and hashed ids.
WITH rows AS (SELECT DISTINCT * FROM rx_period),
rev AS (SELECT DISTINCT rxclaimnbr FROM rows WHERE trim(claim_status) = 'X'),
paid AS (
  SELECT *, trim(dtefilled) AS d FROM rows WHERE trim(claim_status) = 'P' AND rxclaimnbr NOT IN (SELECT rxclaimnbr FROM rev)
), dec AS (
  SELECT *, CAST(try_strptime(CASE WHEN regexp_full_match(d, '[0-9]{8}') THEN d
                                   WHEN regexp_full_match(d, '[01][0-9]{6}') AND d <> '0000000'
                                     THEN (CASE WHEN substr(d, 1, 1) = '1' THEN '20' ELSE '19' END) || substr(d, 2, 6) END, '%Y%m%d') AS DATE) AS fill_date
  FROM paid
), ndc AS (
  SELECT x.productid, x.fill_date, min(n.cui) AS drug_cui
  FROM (SELECT DISTINCT productid, fill_date FROM dec WHERE productid IS NOT NULL AND fill_date IS NOT NULL) x
  JOIN concept_map n ON n.code_set = 'NDC' AND n.local_code = x.productid
   AND (n.eff_start IS NULL OR x.fill_date >= n.eff_start) AND (n.eff_end IS NULL OR x.fill_date <= n.eff_end)
  GROUP BY ALL
)
SELECT sha256(d.rxclaimnbr) AS claim_token, sha256(d.memberid) AS member_token, d.plan_type, d.productid, n.drug_cui, d.fill_date,
  TRY_CAST(regexp_replace(trim(d.paid_amt), '\.$', '') AS DECIMAL(38,2)) AS paid_amount,
  CASE WHEN TRY_CAST(trim(d.refill) AS INTEGER) = 0 THEN 'Y' ELSE 'N' END AS first_fill,
  CASE WHEN upper(trim(d.mail_order_yn)) = 'Y' THEN 'Y' ELSE 'N' END AS mail_order, d.npiprov
FROM dec d LEFT JOIN ndc n ON n.productid = d.productid AND n.fill_date = d.fill_date
), plans AS (SELECT unnest(['COMM', 'PARTD']) AS plan), c AS (
  SELECT 'CLAIMS_' || plan AS table_name, count(claims.claim_token) AS row_count, min(fill_date) AS first_fill_date, max(fill_date) AS last_fill_date,
    count(*) FILTER (fill_date <> DATE '1900-01-01' AND year(fill_date) NOT BETWEEN 1800 AND 2099) AS bad_dates
  FROM plans LEFT JOIN claims ON plan_type = plan GROUP BY 1
)
SELECT * FROM c
UNION ALL SELECT 'COVERAGE_' || plan, count(DISTINCT memberid), NULL, NULL, 0 FROM plans LEFT JOIN rx_claims ON plan_type = plan GROUP BY 1
UNION ALL SELECT 'IDENTITY', count(DISTINCT memberid), NULL, NULL, 0 FROM rx_period
