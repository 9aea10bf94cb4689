"""Reference SQL (DuckDB dialect) for the shopper journeys, over a view named ``user_behavior``."""

# Sessions that end after 30 minutes without activity.
USER_SESSIONS_SQL = """
WITH g AS (
  SELECT *, epoch_s - lag(epoch_s) OVER (PARTITION BY user_id ORDER BY epoch_s) AS gap
  FROM user_behavior WHERE epoch_s IS NOT NULL),
s AS (SELECT *, sum(CASE WHEN gap <= 1800 THEN 0 ELSE 1 END) OVER
        (PARTITION BY user_id ORDER BY epoch_s, gap DESC NULLS FIRST ROWS UNBOUNDED PRECEDING) AS nr FROM g)
SELECT user_id, make_timestamp(min(epoch_s) * 1000000) AS session_start, make_timestamp(max(epoch_s) * 1000000) AS session_end,
       count(*) AS events, count(*) FILTER (WHERE behavior = 'pv') AS views,
       count(*) FILTER (WHERE behavior = 'buy') AS purchases, count(DISTINCT item_id) AS items
FROM s GROUP BY user_id, nr
"""

# Viewers of each item who put it in the cart and bought it from their first view on.
ITEM_PURCHASE_FUNNEL_SQL = """
WITH v AS (SELECT item_id, user_id, min(epoch_s) AS first FROM user_behavior
           WHERE behavior = 'pv' AND epoch_s IS NOT NULL GROUP BY 1, 2),
s AS (SELECT v.item_id, v.user_id, coalesce(bool_or(b.behavior = 'cart'), false) AS carted,
             coalesce(bool_or(b.behavior = 'buy'), false) AS bought
      FROM v LEFT JOIN user_behavior b ON b.item_id = v.item_id AND b.user_id = v.user_id AND b.epoch_s >= v.first GROUP BY 1, 2)
SELECT item_id, count(*) AS viewers, count(*) FILTER (WHERE carted) AS carted, count(*) FILTER (WHERE bought) AS bought,
       count(*) FILTER (WHERE bought) / CAST(count(*) AS DOUBLE) AS conversion
FROM s GROUP BY item_id
"""

# The five items most often in the same basket (one user's purchases of a UTC day).
ITEMS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT user_id, CAST(make_timestamp(epoch_s * 1000000) AS DATE) AS day, item_id
           FROM user_behavior WHERE behavior = 'buy' AND epoch_s IS NOT NULL),
p AS (SELECT x.item_id, y.item_id AS companion_id, count(*) AS baskets
      FROM b x JOIN b y ON x.user_id = y.user_id AND x.day = y.day AND x.item_id <> y.item_id GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY baskets DESC, companion_id) AS rank FROM p)
SELECT r.item_id, CAST(rank AS INTEGER) AS rank, companion_id, baskets, baskets / CAST(n AS DOUBLE) AS confidence
FROM r JOIN (SELECT item_id, count(*) AS n FROM b GROUP BY 1) h ON h.item_id = r.item_id WHERE rank <= 5
"""

# Users by the day they were first seen, and how many of them come back on each later day.
USER_RETENTION_DAILY_SQL = """
WITH a AS (SELECT DISTINCT user_id, CAST(make_timestamp(epoch_s * 1000000) AS DATE) AS day
           FROM user_behavior WHERE epoch_s IS NOT NULL),
c AS (SELECT user_id, min(day) AS cohort_day FROM a GROUP BY 1),
n AS (SELECT cohort_day, count(*) AS cohort_users FROM c GROUP BY 1)
SELECT cohort_day, CAST(day - cohort_day AS INTEGER) AS day_number, cohort_users, count(*) AS active_users,
       CAST(count(*) AS DOUBLE) / cohort_users AS retention
FROM a JOIN c USING (user_id) JOIN n USING (cohort_day) GROUP BY cohort_day, day, cohort_users
"""
