"""Reference SQL (DuckDB dialect) for the login jobs, over a view named ``login_events``."""

# Failure right after a failure of the same account in arrival order, signed gap <= 2 s.
LOGIN_FAILURES_BY_ARRIVAL_SQL = """
WITH o AS (
  SELECT *, lag(event_type) OVER w AS pt, lag(epoch_s) OVER w AS pe, lag(seq) OVER w AS ps
  FROM login_events WINDOW w AS (PARTITION BY user_id ORDER BY seq))
SELECT user_id, make_timestamp(pe * 1000000) AS first_fail_ts, make_timestamp(epoch_s * 1000000) AS last_fail_ts,
       ps AS first_seq, seq AS last_seq
FROM o WHERE event_type = 'fail' AND pt = 'fail' AND epoch_s - pe <= 2
"""

# Adjacent failures in event-time order less than 2 s apart.
LOGIN_FAILURES_SQL = """
WITH o AS (
  SELECT *, lag(event_type) OVER w AS pt, lag(epoch_s) OVER w AS pe, lag(seq) OVER w AS ps
  FROM login_events WINDOW w AS (PARTITION BY user_id ORDER BY epoch_s, seq))
SELECT user_id, make_timestamp(pe * 1000000) AS first_fail_ts, make_timestamp(epoch_s * 1000000) AS last_fail_ts,
       ps AS first_seq, seq AS last_seq
FROM o WHERE event_type = 'fail' AND pt = 'fail' AND epoch_s - pe < 2
"""

# Three adjacent failures in event-time order within 10 s.
LOGIN_FAILURE_BURSTS_SQL = """
WITH o AS (
  SELECT *, lag(event_type, 1) OVER w AS t1, lag(event_type, 2) OVER w AS t2,
         lag(epoch_s, 2) OVER w AS e2, lag(seq, 2) OVER w AS s2
  FROM login_events WINDOW w AS (PARTITION BY user_id ORDER BY epoch_s, seq))
SELECT user_id, make_timestamp(e2 * 1000000) AS first_fail_ts, make_timestamp(epoch_s * 1000000) AS last_fail_ts,
       s2 AS first_seq, seq AS last_seq, 3 AS fails
FROM o WHERE event_type = 'fail' AND t1 = 'fail' AND t2 = 'fail' AND epoch_s - e2 < 10
"""

_MARKED = """
  SELECT *, max(epoch_s) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS w
  FROM login_events
"""

# Rows the streaming warning drops: at least 6 s behind the largest earlier event time.
DROPPED_LOGIN_EVENTS_SQL = f"""
SELECT user_id, ip, event_type, epoch_s, seq, w - epoch_s AS lag_s FROM ({_MARKED})
WHERE w IS NOT NULL AND epoch_s <= w - 6
"""

# The event-time warning over rows the stream keeps.
LOGIN_FAILURES_STREAM_SQL = f"""
WITH k AS (SELECT * FROM ({_MARKED}) WHERE w IS NULL OR epoch_s > w - 6),
o AS (
  SELECT *, lag(event_type) OVER v AS pt, lag(epoch_s) OVER v AS pe, lag(seq) OVER v AS ps
  FROM k WINDOW v AS (PARTITION BY user_id ORDER BY epoch_s, seq))
SELECT user_id, make_timestamp(pe * 1000000) AS first_fail_ts, make_timestamp(epoch_s * 1000000) AS last_fail_ts,
       ps AS first_seq, seq AS last_seq
FROM o WHERE event_type = 'fail' AND pt = 'fail' AND epoch_s - pe < 2
"""

# Failures and distinct accounts per source address per UTC hour.
FAILED_LOGINS_BY_IP_HOURLY_SQL = """
SELECT make_timestamp(CAST(floor(epoch_s / 3600) AS BIGINT) * 3600 * 1000000) AS hour_start, ip,
       count(*) AS fails, count(DISTINCT user_id) AS users
FROM login_events WHERE event_type = 'fail' AND ip IS NOT NULL GROUP BY 1, 2
"""

# Ten accounts with most failures per UTC day.
TOP_FAILED_ACCOUNTS_DAILY_SQL = """
WITH c AS (
  SELECT CAST(make_timestamp(epoch_s * 1000000) AS DATE) AS day, user_id, count(*) AS fails,
         count(DISTINCT ip) AS ips
  FROM login_events WHERE event_type = 'fail' GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY fails DESC, user_id) AS rank FROM c)
SELECT day, CAST(rank AS INTEGER) AS rank, user_id, fails, ips FROM r WHERE rank <= 10
"""

# The stream in arrival order warns of the same pairs.
LOGIN_FAILURES_BY_ARRIVAL_STREAM_SQL = LOGIN_FAILURES_BY_ARRIVAL_SQL

# Successes right after three failures of the account within a minute.
LOGIN_TAKEOVERS_SQL = """
WITH o AS (
  SELECT *, lag(event_type, 1) OVER v AS a, lag(event_type, 2) OVER v AS b, lag(event_type, 3) OVER v AS c,
         lag(epoch_s, 3) OVER v AS first
  FROM login_events WINDOW v AS (PARTITION BY user_id ORDER BY epoch_s, seq))
SELECT user_id, seq, make_timestamp(epoch_s * 1000000) AS ts, ip, make_timestamp(first * 1000000) AS first_fail_ts
FROM o WHERE event_type = 'success' AND a = 'fail' AND b = 'fail' AND c = 'fail' AND epoch_s - first < 60
"""
