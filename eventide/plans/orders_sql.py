"""Reference SQL (DuckDB dialect) for the order jobs, over a view named ``order_events``."""

_EVENTS = "SELECT * FROM order_events WHERE event_type IN ('create', 'pay')"

# Each create with the first later pay of its order, paid when within 900 s.
ORDER_TIMEOUTS_SQL = f"""
WITH o AS (
  SELECT *, first_value(CASE WHEN event_type = 'pay' THEN epoch_s END IGNORE NULLS) OVER (
              PARTITION BY order_id ORDER BY epoch_s, seq ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS np
  FROM ({_EVENTS}))
SELECT order_id, make_timestamp(epoch_s * 1000000) AS create_ts,
       CASE WHEN np - epoch_s < 900 THEN make_timestamp(np * 1000000) END AS pay_ts,
       CASE WHEN np - epoch_s < 900 THEN 'paid' ELSE 'timeout' END AS status
FROM o WHERE event_type = 'create'
"""


def _status_sql(deadline_s: int, events: str = _EVENTS) -> str:
    return f"""
WITH f AS (
  SELECT order_id, arg_min(epoch_s, (epoch_s, seq)) FILTER (WHERE event_type = 'create') AS c,
         arg_min(epoch_s, (epoch_s, seq)) FILTER (WHERE event_type = 'pay') AS p
  FROM ({events}) GROUP BY order_id)
SELECT order_id, make_timestamp(c * 1000000) AS create_ts, make_timestamp(p * 1000000) AS pay_ts,
       CASE WHEN c IS NULL THEN 'create_not_found' WHEN p IS NULL THEN 'timeout'
            WHEN p < c + {deadline_s} THEN 'paid' ELSE 'paid_late' END AS status
FROM f
"""


# One outcome per order with a 15-minute deadline.
ORDER_STATUS_SQL = _status_sql(900)

# One outcome per order with a 75-minute deadline.
ORDER_STATUS_AS_WRITTEN_SQL = _status_sql(4500)

_STREAM_KEPT = """
  SELECT * FROM (
    SELECT *, max(epoch_s) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS w
    FROM order_events)
  WHERE event_type IN ('create', 'pay') AND (w IS NULL OR epoch_s > w - 900)
"""

# Rows a streaming outcome job emits per order.
ORDER_STATUS_STREAM_SQL = f"""
WITH s AS ({_status_sql(900, _STREAM_KEPT)})
SELECT order_id, 1 AS seq_no, create_ts, CASE WHEN status = 'paid_late' THEN NULL ELSE pay_ts END AS pay_ts,
       CASE WHEN status = 'paid_late' THEN 'timeout' ELSE status END AS status
FROM s
UNION ALL
SELECT order_id, 2 AS seq_no,
       CASE WHEN pay_ts < create_ts + INTERVAL 1 DAY THEN create_ts END AS create_ts, pay_ts,
       CASE WHEN pay_ts < create_ts + INTERVAL 1 DAY THEN 'paid_late' ELSE 'create_not_found' END AS status
FROM s WHERE status = 'paid_late'
"""

# Create-to-pay matching over rows an ascending watermark keeps.
ORDER_TIMEOUTS_STREAM_SQL = """
WITH k AS (
  SELECT * FROM (
    SELECT *, max(epoch_s) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS w
    FROM order_events)
  WHERE event_type IN ('create', 'pay') AND (w IS NULL OR epoch_s >= w)),
o AS (
  SELECT *, first_value(CASE WHEN event_type = 'pay' THEN epoch_s END IGNORE NULLS) OVER (
              PARTITION BY order_id ORDER BY epoch_s, seq ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS np
  FROM k)
SELECT order_id, make_timestamp(epoch_s * 1000000) AS create_ts,
       CASE WHEN np - epoch_s < 900 THEN make_timestamp(np * 1000000) END AS pay_ts,
       CASE WHEN np - epoch_s < 900 THEN 'paid' ELSE 'timeout' END AS status
FROM o WHERE event_type = 'create'
"""

# Orders per outcome per UTC hour of creation, with the median delay.
ORDER_OUTCOMES_HOURLY_SQL = f"""
SELECT date_trunc('hour', coalesce(create_ts, pay_ts)) AS hour_start, status, count(*) AS orders,
       CAST(quantile_cont(epoch(pay_ts) - epoch(create_ts), 0.5) AS DOUBLE) AS median_delay_s
FROM ({ORDER_STATUS_SQL}) GROUP BY 1, 2
"""

# Creation-to-payment delay quantiles per UTC day of creation, for orders with both events.
ORDER_PAYMENT_DELAY_PERCENTILES_DAILY_SQL = f"""
SELECT CAST(create_ts AS DATE) AS day, count(*) AS paid_orders,
       CAST(quantile_cont(epoch(pay_ts) - epoch(create_ts), 0.5) AS DOUBLE) AS p50_delay_s,
       CAST(quantile_cont(epoch(pay_ts) - epoch(create_ts), 0.9) AS DOUBLE) AS p90_delay_s,
       CAST(quantile_cont(epoch(pay_ts) - epoch(create_ts), 0.99) AS DOUBLE) AS p99_delay_s
FROM ({ORDER_STATUS_SQL}) WHERE create_ts IS NOT NULL AND pay_ts IS NOT NULL GROUP BY 1
"""
