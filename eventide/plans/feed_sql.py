"""Reference SQL (DuckDB dialect) for the behaviour-topic jobs, over views named
``behavior_feed`` and ``user_behavior``."""

# Typed and validated messages, one row per message.
INGEST_BEHAVIOR_FEED_SQL = """
WITH s AS (
  SELECT kafka_partition, kafka_offset, broker_ts,
         CASE WHEN len(string_split(value, ',')) = 5 THEN string_split(value, ',') END AS f
  FROM behavior_feed),
p AS (
  SELECT kafka_partition, kafka_offset, broker_ts,
         CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS u,
         CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS i,
         CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS c,
         f[4] AS b,
         CASE WHEN regexp_full_match(f[5], '[+-]?[0-9]+') THEN TRY_CAST(f[5] AS BIGINT) END AS e
  FROM s),
q AS (
  SELECT *, coalesce(u IS NOT NULL AND i IS NOT NULL AND c IS NOT NULL AND e IS NOT NULL, false) AS ok FROM p)
SELECT kafka_partition, kafka_offset, broker_ts,
       CASE WHEN ok THEN u END AS user_id, CASE WHEN ok THEN i END AS item_id,
       CASE WHEN ok THEN c END AS category_id, CASE WHEN ok THEN b END AS behavior,
       CASE WHEN ok THEN e END AS epoch_s,
       CASE WHEN NOT ok THEN 'malformed'
            WHEN e - CAST(floor(epoch(broker_ts)) AS BIGINT) > 3600 THEN 'future'
            ELSE 'valid' END AS status
FROM q
"""

_VALID_WITH_WATERMARK = f"""
  SELECT *, max(epoch_s) OVER (ORDER BY broker_ts, kafka_partition, kafka_offset
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS w
  FROM ({INGEST_BEHAVIOR_FEED_SQL}) WHERE status = 'valid'
"""

# Fate of each message under the ascending watermark of the 1 h / 5 min windows.
LATE_FEED_MESSAGES_SQL = f"""
SELECT kafka_partition, kafka_offset,
       CASE WHEN w IS NULL OR CAST(floor(epoch_s / 300) AS BIGINT) * 300 + 300 > w THEN 'on_time'
            WHEN CAST(floor(epoch_s / 300) AS BIGINT) * 300 + 3600 > w THEN 'late'
            ELSE 'too_late' END AS status
FROM ({_VALID_WITH_WATERMARK})
UNION ALL
SELECT kafka_partition, kafka_offset, status FROM ({INGEST_BEHAVIOR_FEED_SQL}) WHERE status <> 'valid'
"""

# Top 3 viewed items per 1 h / 5 min window, counting messages only in windows still open.
HOT_ITEMS_FROM_FEED_SQL = f"""
WITH v AS (SELECT item_id, CAST(floor(epoch_s / 300) AS BIGINT) AS p, w
           FROM ({_VALID_WITH_WATERMARK}) WHERE behavior = 'pv'),
c AS (SELECT item_id, p + j AS e, count(*) AS cnt FROM v CROSS JOIN range(1, 13) AS r(j)
      WHERE w IS NULL OR (p + j) * 300 > w GROUP BY item_id, p + j),
r AS (SELECT *, row_number() OVER (PARTITION BY e ORDER BY cnt DESC, item_id) AS rank FROM c)
SELECT make_timestamp(e * 300 * 1000000) AS window_end, CAST(rank AS INTEGER) AS rank, item_id, cnt
FROM r WHERE rank <= 3
"""

_COUNTED_HOURLY = f"""
  SELECT user_id, (CAST(floor(epoch_s / 3600) AS BIGINT) + 1) * 3600 AS e
  FROM ({_VALID_WITH_WATERMARK})
  WHERE behavior = 'pv' AND (w IS NULL OR (CAST(floor(epoch_s / 3600) AS BIGINT) + 1) * 3600 > w)
"""

# Views per UTC hour among messages that arrived before their hour closed.
FEED_PAGE_VIEWS_HOURLY_SQL = f"""
SELECT make_timestamp(e * 1000000) AS window_end, count(*) AS pv FROM ({_COUNTED_HOURLY}) GROUP BY e
"""

# Distinct viewing users per UTC hour among messages counted in time.
FEED_UNIQUE_VISITORS_HOURLY_SQL = f"""
SELECT make_timestamp(e * 1000000) AS window_end, count(DISTINCT user_id) AS uv FROM ({_COUNTED_HOURLY}) GROUP BY e
"""

# Behaviour rows rendered as comma-separated message values.
PUBLISH_BEHAVIOR_TO_FEED_SQL = """
SELECT concat_ws(',', coalesce(CAST(user_id AS VARCHAR), ''), coalesce(CAST(item_id AS VARCHAR), ''),
                 coalesce(CAST(category_id AS VARCHAR), ''), coalesce(behavior, ''),
                 coalesce(CAST(epoch_s AS VARCHAR), '')) AS value
FROM user_behavior
"""

# Views by visitors whose bit an earlier counted view of the hour has set.
FEED_REPEAT_VISITS_SQL = f"""
WITH v AS (
  SELECT *, (CAST(floor(epoch_s / 3600) AS BIGINT) + 1) * 3600 AS e,
         list_reduce(list_transform(str_split(CAST(user_id AS VARCHAR), ''), lambda ch: CAST(ascii(ch) AS BIGINT)),
                     lambda a, x: (a * 61 + x) % 536870912, CAST(0 AS BIGINT)) AS bit
  FROM ({_VALID_WITH_WATERMARK}) WHERE behavior = 'pv'),
n AS (SELECT *, row_number() OVER (PARTITION BY e, bit ORDER BY broker_ts, kafka_partition, kafka_offset) AS nth
      FROM v WHERE w IS NULL OR e > w)
SELECT kafka_partition, kafka_offset, make_timestamp(e * 1000000) AS window_end, user_id,
       make_timestamp(epoch_s * 1000000) AS ts
FROM n WHERE nth > 1
"""
