-- Instructions nulled when they contain a phone-like number.
WITH v AS (SELECT DISTINCT ON (order_med_id, update_date) order_med_id, update_date, sig FROM med_orders)
SELECT order_med_id, update_date,
  CASE WHEN regexp_matches(sig, '(^|[^0-9])\(?[0-9]{3}[-. )]?[0-9]{3}[-. )]?[0-9]{4}([^0-9]|$)') THEN NULL ELSE sig END AS sig_clean
FROM v
