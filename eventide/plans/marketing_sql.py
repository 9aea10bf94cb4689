"""Reference SQL (DuckDB dialect) for the marketing jobs, over a view named ``marketing_events``."""

_PANES = """
  SELECT channel, CAST(floor(epoch_ms / 5000) AS BIGINT) AS p
  FROM marketing_events WHERE behavior IS DISTINCT FROM 'UNINSTALL'
"""

# Non-uninstall events per channel in 1 h windows sliding by 5 s.
MARKETING_BY_CHANNEL_SQL = f"""
SELECT make_timestamp((p + j - 720) * 5000 * 1000) AS window_start,
       make_timestamp((p + j) * 5000 * 1000) AS window_end, channel, count(*) AS cnt
FROM ({_PANES}) CROSS JOIN range(1, 721) AS r(j) GROUP BY p + j, channel
"""

# Non-uninstall events of all channels in 1 h windows sliding by 5 s.
MARKETING_TOTAL_SQL = f"""
SELECT make_timestamp((p + j - 720) * 5000 * 1000) AS window_start,
       make_timestamp((p + j) * 5000 * 1000) AS window_end, 'total' AS channel, count(*) AS cnt
FROM ({_PANES}) CROSS JOIN range(1, 721) AS r(j) GROUP BY p + j
"""

# The same as a stream counts them: only in windows that end after all earlier events.
MARKETING_TOTAL_STREAM_SQL = """
WITH w AS (SELECT *, max(epoch_ms) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
           FROM marketing_events),
v AS (SELECT CAST(floor(epoch_ms / 5000) AS BIGINT) AS p, wm FROM w WHERE behavior IS DISTINCT FROM 'UNINSTALL')
SELECT make_timestamp((p + j - 720) * 5000 * 1000) AS window_start,
       make_timestamp((p + j) * 5000 * 1000) AS window_end, 'total' AS channel, count(*) AS cnt
FROM v CROSS JOIN range(1, 721) AS r(j) WHERE wm IS NULL OR (p + j) * 5000 > wm GROUP BY p + j
"""

# Events and distinct users per channel and behaviour per UTC hour.
MARKETING_USERS_HOURLY_SQL = """
SELECT make_timestamp(CAST(floor(epoch_ms / 3600000) AS BIGINT) * 3600000 * 1000) AS hour_start,
       channel, behavior, count(*) AS events, count(DISTINCT user_id) AS users
FROM marketing_events GROUP BY 1, 2, 3
"""

# Purchases per day and channel of the buyer's latest install before.
PURCHASES_BY_INSTALL_CHANNEL_SQL = """
WITH w AS (
  SELECT *, last_value(CASE WHEN behavior = 'INSTALL' THEN channel END IGNORE NULLS) OVER
    (PARTITION BY user_id ORDER BY epoch_ms, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS credited
  FROM marketing_events)
SELECT CAST(make_timestamp(epoch_ms * 1000) AS DATE) AS day, credited AS channel, count(*) AS purchases,
       count(DISTINCT user_id) AS buyers
FROM w WHERE behavior = 'PURCHASE' GROUP BY 1, 2
"""
