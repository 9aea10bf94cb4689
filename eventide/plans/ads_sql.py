"""Reference SQL (DuckDB dialect) for the ad-click jobs, over a view named ``ad_clicks``."""

# Clicks per province in 1 h windows sliding by 5 s.
AD_CLICKS_BY_PROVINCE_SQL = """
WITH v AS (SELECT province, CAST(floor(epoch_s / 5) AS BIGINT) AS p FROM ad_clicks)
SELECT make_timestamp((p + j) * 5 * 1000000) AS window_end, province, count(*) AS cnt
FROM v CROSS JOIN range(1, 721) AS r(j) GROUP BY p + j, province
"""

_NUMBERED = """
  SELECT *, row_number() OVER (PARTITION BY user_id, ad_id, CAST(make_timestamp(epoch_s * 1000000) AS DATE)
                               ORDER BY seq) AS nth
  FROM ad_clicks
"""

# Clicks passing the 100-per-day cap of each (user, ad).
AD_CLICKS_WITHIN_CAP_SQL = f"""
SELECT user_id, ad_id, province, city, epoch_s, seq FROM ({_NUMBERED}) WHERE nth <= 100
"""

# The 101st click of each (user, ad, day) that has one.
AD_BLACKLIST_SQL = f"""
SELECT user_id, ad_id, CAST(make_timestamp(epoch_s * 1000000) AS DATE) AS day,
       make_timestamp(epoch_s * 1000000) AS ts, seq, 'Click over 100 times today.' AS message
FROM ({_NUMBERED}) WHERE nth = 101
"""

# Capped clicks per province in 1 h windows sliding by 5 s.
CAPPED_AD_CLICKS_BY_PROVINCE_SQL = f"""
WITH v AS (SELECT province, CAST(floor(epoch_s / 5) AS BIGINT) AS p FROM ({_NUMBERED}) WHERE nth <= 100)
SELECT make_timestamp((p + j) * 5 * 1000000) AS window_end, province, count(*) AS cnt
FROM v CROSS JOIN range(1, 721) AS r(j) GROUP BY p + j, province
"""

# The same as a stream counts them: only in windows that end after all earlier clicks.
CAPPED_AD_CLICKS_STREAM_SQL = f"""
WITH w AS (SELECT *, max(epoch_s) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
           FROM ({_NUMBERED})),
v AS (SELECT province, CAST(floor(epoch_s / 5) AS BIGINT) AS p, wm FROM w WHERE nth <= 100)
SELECT make_timestamp((p + j) * 5 * 1000000) AS window_end, province, count(*) AS cnt
FROM v CROSS JOIN range(1, 721) AS r(j) WHERE wm IS NULL OR (p + j) * 5 > wm GROUP BY p + j, province
"""

# Three most clicked ads per province and UTC day.
TOP_ADS_BY_PROVINCE_DAILY_SQL = """
WITH c AS (
  SELECT CAST(make_timestamp(epoch_s * 1000000) AS DATE) AS day, province, ad_id,
         count(*) AS cnt, count(DISTINCT user_id) AS users
  FROM ad_clicks WHERE province IS NOT NULL GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY day, province ORDER BY cnt DESC, ad_id) AS rank FROM c)
SELECT day, province, CAST(rank AS INTEGER) AS rank, ad_id, cnt, users FROM r WHERE rank <= 3
"""

# Per UTC day: clicks, passed and dropped by the cap, blacklisted pairs, largest pair.
DAILY_CAP_SUMMARY_SQL = """
WITH g AS (
  SELECT CAST(make_timestamp(epoch_s * 1000000) AS DATE) AS day, user_id, ad_id, count(*) AS n
  FROM ad_clicks GROUP BY 1, 2, 3)
SELECT day, CAST(sum(n) AS BIGINT) AS clicks, CAST(sum(least(n, 100)) AS BIGINT) AS passed,
       CAST(sum(n) - sum(least(n, 100)) AS BIGINT) AS dropped,
       count(*) FILTER (WHERE n > 100) AS blacklisted, max(n) AS top_group_clicks
FROM g GROUP BY day
"""
