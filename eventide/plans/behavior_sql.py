"""Reference SQL (DuckDB dialect) for the behaviour-log analyses, over a view named
``user_behavior``. Tests run it beside the Spark plans on the same rows and compare."""

# Views of each item in each 1 h window sliding by 5 min, one row per (window, item).
ITEM_VIEW_COUNTS_SLIDING_SQL = """
WITH v AS (
  SELECT item_id, CAST(floor(epoch_s / 300) AS BIGINT) AS p
  FROM user_behavior WHERE behavior = 'pv' AND epoch_s IS NOT NULL),
c AS (
  SELECT item_id, p + j AS e, count(*) AS cnt
  FROM v CROSS JOIN range(1, 13) AS r(j) GROUP BY item_id, p + j)
SELECT make_timestamp((e - 12) * 300 * 1000000) AS window_start,
       make_timestamp(e * 300 * 1000000) AS window_end, item_id, cnt
FROM c
"""

# Top 3 items by views per 1 h / 5 min window, ties by item id.
HOT_ITEMS_SQL = f"""
WITH c AS ({ITEM_VIEW_COUNTS_SLIDING_SQL}),
r AS (SELECT window_end, item_id, cnt,
             row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id) AS rank FROM c)
SELECT window_end, CAST(rank AS INTEGER) AS rank, item_id, cnt FROM r WHERE rank <= 3
"""

# Printable leaderboard per window of the hot-items ranking.
ITEM_LEADERBOARD_TEXT_SQL = f"""
WITH h AS ({HOT_ITEMS_SQL})
SELECT window_end,
       'window_end=' || strftime(window_end, '%Y-%m-%d %H:%M:%S') || chr(10) ||
       string_agg('No' || rank || ': item_id=' || item_id || ' pv=' || cnt, chr(10) ORDER BY rank) AS board
FROM h GROUP BY window_end
"""

# Views and mean epoch second per item and 1 h / 5 min window.
ITEM_WINDOW_MEAN_TIME_SQL = """
WITH v AS (
  SELECT item_id, epoch_s, CAST(floor(epoch_s / 300) AS BIGINT) AS p
  FROM user_behavior WHERE behavior = 'pv' AND epoch_s IS NOT NULL)
SELECT make_timestamp((p + j) * 300 * 1000000) AS window_end, item_id, count(*) AS cnt,
       CAST(sum(epoch_s) AS DOUBLE) / count(*) AS mean_epoch_s
FROM v CROSS JOIN range(1, 13) AS r(j) GROUP BY item_id, p + j
"""

# Top 3 categories by views per 1 h / 5 min window.
HOT_CATEGORIES_SQL = """
WITH v AS (
  SELECT category_id, CAST(floor(epoch_s / 300) AS BIGINT) AS p FROM user_behavior
  WHERE behavior = 'pv' AND epoch_s IS NOT NULL AND category_id IS NOT NULL),
c AS (SELECT category_id, p + j AS e, count(*) AS cnt
      FROM v CROSS JOIN range(1, 13) AS r(j) GROUP BY category_id, p + j),
r AS (SELECT e, category_id, cnt,
             row_number() OVER (PARTITION BY e ORDER BY cnt DESC, category_id) AS rank FROM c)
SELECT make_timestamp(e * 300 * 1000000) AS window_end, CAST(rank AS INTEGER) AS rank, category_id, cnt
FROM r WHERE rank <= 3
"""

# Ten most bought items per UTC day.
TOP_PURCHASED_ITEMS_DAILY_SQL = """
WITH c AS (
  SELECT CAST(make_timestamp(epoch_s * 1000000) AS DATE) AS day, item_id, count(*) AS cnt
  FROM user_behavior WHERE behavior = 'buy' AND epoch_s IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY cnt DESC, item_id) AS rank FROM c)
SELECT day, CAST(rank AS INTEGER) AS rank, item_id, cnt FROM r WHERE rank <= 10
"""

# Events and distinct users per behaviour value per UTC hour.
BEHAVIOR_COUNTS_HOURLY_SQL = """
SELECT make_timestamp(CAST(floor(epoch_s / 3600) AS BIGINT) * 3600 * 1000000) AS hour_start, behavior,
       count(*) AS events, count(DISTINCT user_id) AS users
FROM user_behavior WHERE epoch_s IS NOT NULL GROUP BY 1, 2
"""

_HOURLY_VIEWS = """
  SELECT user_id, epoch_s, seq,
         make_timestamp((CAST(floor(epoch_s / 3600) AS BIGINT) + 1) * 3600 * 1000000) AS window_end,
         list_reduce(list_transform(str_split(CAST(user_id AS VARCHAR), ''), lambda ch: CAST(ascii(ch) AS BIGINT)),
                     lambda a, x: (a * 61 + x) % 536870912, CAST(0 AS BIGINT)) AS off
  FROM user_behavior WHERE behavior = 'pv' AND epoch_s IS NOT NULL
"""

# Views per UTC hour.
PAGE_VIEWS_HOURLY_SQL = f"""
WITH v AS ({_HOURLY_VIEWS}) SELECT window_end, count(*) AS pv FROM v GROUP BY 1
"""

# Exact distinct viewing users per UTC hour.
UNIQUE_VISITORS_HOURLY_SQL = f"""
WITH v AS ({_HOURLY_VIEWS}) SELECT window_end, count(DISTINCT user_id) AS uv FROM v GROUP BY 1
"""

# Distinct bitmap offsets (2^29 bits) of viewing users per UTC hour.
BLOOM_VISITORS_HOURLY_SQL = f"""
WITH v AS ({_HOURLY_VIEWS}) SELECT window_end, count(DISTINCT off) AS uv FROM v GROUP BY 1
"""

# Hourly events, views, exact and bitmap visitors, and buyers.
TRAFFIC_HOURLY_SQL = f"""
WITH v AS ({_HOURLY_VIEWS}),
a AS (
  SELECT make_timestamp((CAST(floor(epoch_s / 3600) AS BIGINT) + 1) * 3600 * 1000000) AS window_end,
         count(*) AS events,
         count(*) FILTER (WHERE behavior = 'pv') AS pv,
         count(DISTINCT user_id) FILTER (WHERE behavior = 'pv') AS uv,
         count(DISTINCT user_id) FILTER (WHERE behavior = 'buy') AS buyers
  FROM user_behavior WHERE epoch_s IS NOT NULL GROUP BY 1),
b AS (SELECT window_end, count(DISTINCT off) AS bloom_uv FROM v GROUP BY 1)
SELECT a.window_end, events, pv, uv, coalesce(bloom_uv, 0) AS bloom_uv, buyers
FROM a LEFT JOIN b USING (window_end)
"""

_NUMBERED_VIEWS = f"""
  SELECT *, row_number() OVER (PARTITION BY window_end, off ORDER BY seq) AS nth FROM ({_HOURLY_VIEWS})
"""

# First visit of each bitmap offset per UTC hour, with the running visitor count.
RUNNING_VISITORS_SQL = f"""
WITH f AS (SELECT * FROM ({_NUMBERED_VIEWS}) WHERE nth = 1)
SELECT window_end, user_id, seq, make_timestamp(epoch_s * 1000000) AS ts,
       row_number() OVER (PARTITION BY window_end ORDER BY seq) AS uv
FROM f
"""

# Views of an offset already seen earlier in the same UTC hour.
REPEAT_VISITS_SQL = f"""
SELECT window_end, user_id, seq, make_timestamp(epoch_s * 1000000) AS ts
FROM ({_NUMBERED_VIEWS}) WHERE nth > 1
"""

# Views per category and UTC hour, and each category's share of the hour's categorised views.
ITEM_CATEGORY_SHARE_HOURLY_SQL = """
WITH c AS (
  SELECT make_timestamp(CAST(floor(epoch_s / 3600) AS BIGINT) * 3600 * 1000000) AS hour_start, category_id,
         count(*) AS views
  FROM user_behavior WHERE behavior = 'pv' AND epoch_s IS NOT NULL AND category_id IS NOT NULL
  GROUP BY 1, 2)
SELECT hour_start, category_id, views,
       CAST(views AS DOUBLE) / sum(views) OVER (PARTITION BY hour_start) AS share
FROM c
"""
