"""Reference SQL (DuckDB dialect) for payment reconciliation, over views named
``order_events`` and ``payment_receipts``."""

# One-to-one reconciliation of each transaction's first pay and first receipt, [-3, +5] s.
RECONCILE_PAYMENTS_SQL = """
WITH p AS (
  SELECT tx_id, arg_min(order_id, (epoch_s, seq)) AS order_id, min(epoch_s) AS ps
  FROM order_events WHERE event_type = 'pay' AND tx_id IS NOT NULL AND tx_id <> '' GROUP BY tx_id),
r AS (
  SELECT tx_id, arg_min(pay_channel, (epoch_s, seq)) AS pay_channel, min(epoch_s) AS rs
  FROM payment_receipts GROUP BY tx_id),
j AS (
  SELECT coalesce(p.tx_id, r.tx_id) AS tx_id, order_id, ps, pay_channel, rs,
         coalesce(rs - ps BETWEEN -3 AND 5, false) AS m
  FROM p FULL OUTER JOIN r ON p.tx_id = r.tx_id)
SELECT tx_id, order_id, make_timestamp(ps * 1000000) AS pay_ts, pay_channel, make_timestamp(rs * 1000000) AS receipt_ts,
       'matched' AS status FROM j WHERE m
UNION ALL
SELECT tx_id, order_id, make_timestamp(ps * 1000000), NULL, NULL, 'unmatched_pay' FROM j WHERE NOT m AND ps IS NOT NULL
UNION ALL
SELECT tx_id, NULL, NULL, pay_channel, make_timestamp(rs * 1000000), 'unmatched_receipt' FROM j
WHERE NOT m AND rs IS NOT NULL
"""

# Payments with no receipt in time.
UNMATCHED_PAYMENTS_SQL = f"""
SELECT tx_id, order_id, pay_ts FROM ({RECONCILE_PAYMENTS_SQL}) WHERE status = 'unmatched_pay'
"""

# Receipts with no payment in time.
UNMATCHED_RECEIPTS_SQL = f"""
SELECT tx_id, pay_channel, receipt_ts FROM ({RECONCILE_PAYMENTS_SQL}) WHERE status = 'unmatched_receipt'
"""

# Daily reconciliation counts and match rate.
RECONCILIATION_DAILY_SUMMARY_SQL = f"""
WITH c AS (
  SELECT CAST(coalesce(pay_ts, receipt_ts) AS DATE) AS day,
         count(*) FILTER (WHERE status = 'matched') AS matched,
         count(*) FILTER (WHERE status = 'unmatched_pay') AS unmatched_pay,
         count(*) FILTER (WHERE status = 'unmatched_receipt') AS unmatched_receipt
  FROM ({RECONCILE_PAYMENTS_SQL}) GROUP BY 1)
SELECT *, CASE WHEN matched + unmatched_pay > 0
               THEN CAST(matched AS DOUBLE) / (matched + unmatched_pay) END AS match_rate FROM c
"""

# Every pay-receipt pair with the receipt from 5 s before to 3 s after the pay.
MATCHED_PAYMENTS_SQL = """
SELECT p.tx_id, p.order_id, make_timestamp(p.epoch_s * 1000000) AS pay_ts, r.pay_channel,
       make_timestamp(r.epoch_s * 1000000) AS receipt_ts
FROM order_events p JOIN payment_receipts r
  ON p.tx_id = r.tx_id AND r.epoch_s BETWEEN p.epoch_s - 5 AND p.epoch_s + 3
WHERE p.event_type = 'pay' AND p.tx_id IS NOT NULL AND p.tx_id <> ''
"""

# Orders with their payments and how many of them the provider confirmed.
ORDER_SETTLEMENT_SQL = f"""
WITH o AS (
  SELECT order_id, bool_or(event_type = 'pay') AS paid FROM order_events
  WHERE event_type IN ('create', 'pay') GROUP BY order_id),
c AS (
  SELECT order_id, count(*) AS payments, count(*) FILTER (WHERE status = 'matched') AS settled
  FROM ({RECONCILE_PAYMENTS_SQL}) WHERE status <> 'unmatched_receipt' GROUP BY order_id)
SELECT o.order_id, coalesce(payments, 0) AS payments, coalesce(settled, 0) AS settled,
       CASE WHEN NOT paid THEN 'unpaid' WHEN coalesce(settled, 0) = 0 THEN 'unsettled'
            WHEN settled = 1 THEN 'settled' ELSE 'double_charged' END AS settlement
FROM o LEFT JOIN c ON o.order_id = c.order_id
"""
