"""Reference SQL (DuckDB dialect) for the access-log jobs, over a view named ``access_log``."""

# Parsed request rows, malformed lines kept with null fields.
INGEST_ACCESS_LOG_SQL = """
WITH t AS (SELECT line_no, string_split(line, ' ') AS tk FROM access_log),
p AS (
  SELECT line_no, tk, try_strptime(tk[4], '%d/%m/%Y:%H:%M:%S') AS lt,
         coalesce(len(tk) >= 7
                  AND regexp_full_match(tk[4], '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
                  AND try_strptime(tk[4], '%d/%m/%Y:%H:%M:%S') IS NOT NULL
                  AND regexp_full_match(tk[5], '[+-]([01][0-9]|2[0-3])[0-5][0-9]'), false) AS fits
  FROM t)
SELECT line_no,
       CASE WHEN fits THEN tk[1] END AS ip,
       CASE WHEN fits THEN tk[2] END AS user_id,
       CASE WHEN fits THEN lt - to_seconds((CASE WHEN left(tk[5], 1) = '-' THEN -1 ELSE 1 END)
            * (CAST(substr(tk[5], 2, 2) AS BIGINT) * 3600 + CAST(substr(tk[5], 4, 2) AS BIGINT) * 60)) END AS ts,
       CASE WHEN fits THEN tk[6] END AS method,
       CASE WHEN fits THEN tk[7] END AS url,
       CASE WHEN fits THEN 'ok' ELSE 'malformed' END AS status
FROM p
"""

_PAGES = f"""
  SELECT * FROM ({INGEST_ACCESS_LOG_SQL})
  WHERE status = 'ok' AND method = 'GET' AND NOT (suffix(url, '.css') OR suffix(url, '.js')
        OR suffix(url, '.png') OR suffix(url, '.ico'))
"""

# Requests of every page per 10 min window sliding by 5 s.
URL_VIEW_COUNTS_SLIDING_SQL = f"""
WITH v AS (SELECT url, CAST(floor(epoch_ms(ts) / 5000) AS BIGINT) AS p FROM ({_PAGES}))
SELECT make_timestamp((p + j) * 5000 * 1000) AS window_end, url, count(*) AS cnt
FROM v CROSS JOIN range(1, 121) AS r(j) GROUP BY p + j, url
"""

# Top 5 pages per 10 min / 5 s window.
HOT_URLS_SQL = f"""
WITH c AS ({URL_VIEW_COUNTS_SLIDING_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, url) AS rank FROM c)
SELECT window_end, CAST(rank AS INTEGER) AS rank, url, cnt FROM r WHERE rank <= 5
"""

# Printable leaderboard per window of the page ranking.
URL_LEADERBOARD_TEXT_SQL = f"""
SELECT window_end,
       'window_end=' || strftime(window_end, '%Y-%m-%d %H:%M:%S') || chr(10) ||
       string_agg('No' || rank || ': url=' || url || ' views=' || cnt, chr(10) ORDER BY rank) AS board
FROM ({HOT_URLS_SQL}) GROUP BY window_end
"""

_WATERMARKED = f"""
  SELECT *, epoch_ms(ts) AS t,
         max(epoch_ms(ts)) OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1000 AS wm
  FROM ({INGEST_ACCESS_LOG_SQL}) WHERE status = 'ok'
"""

# Fate of each line under 1 s disorder and 1 min allowed lateness.
LATE_ACCESS_EVENTS_SQL = f"""
SELECT line_no, ts,
       CASE WHEN wm IS NOT NULL AND t - (t % 5000) + 600000 - 1 + 60000 <= wm THEN 'too_late'
            WHEN wm IS NOT NULL AND t - (t % 5000) + 5000 - 1 <= wm THEN 'late'
            ELSE 'on_time' END AS status
FROM ({_WATERMARKED})
UNION ALL
SELECT line_no, ts, status FROM ({INGEST_ACCESS_LOG_SQL}) WHERE status = 'malformed'
"""

# Final page rankings after late revisions.
HOT_URLS_WITH_LATENESS_SQL = f"""
WITH v AS (
  SELECT url, CAST(floor(t / 5000) AS BIGINT) AS p, wm FROM ({_WATERMARKED})
  WHERE method = 'GET' AND NOT (suffix(url, '.css') OR suffix(url, '.js') OR suffix(url, '.png') OR suffix(url, '.ico'))),
c AS (SELECT url, p + j AS e, count(*) AS cnt FROM v CROSS JOIN range(1, 121) AS r(j)
      WHERE wm IS NULL OR (p + j) * 5000 - 1 + 60000 > wm GROUP BY url, p + j),
r AS (SELECT *, row_number() OVER (PARTITION BY e ORDER BY cnt DESC, url) AS rank FROM c)
SELECT make_timestamp(e * 5000 * 1000) AS window_end, CAST(rank AS INTEGER) AS rank, url, cnt
FROM r WHERE rank <= 5
"""

# The rankings written per micro-batch of 1,000 lines: at a window's close, and at each later gain.
HOT_URLS_STREAM_REVISIONS_SQL = f"""
WITH b AS (SELECT *, line_no // 1000 AS m FROM ({_WATERMARKED})),
x AS (SELECT m, max(max(t)) OVER (ORDER BY m) - 1000 AS reach FROM b GROUP BY m),
v AS (
  SELECT m, url, CAST(floor(t / 5000) AS BIGINT) AS p, wm FROM b
  WHERE method = 'GET' AND NOT (suffix(url, '.css') OR suffix(url, '.js') OR suffix(url, '.png') OR suffix(url, '.ico'))),
c AS (SELECT m, url, p + j AS e, count(*) AS n FROM v CROSS JOIN range(1, 121) AS r(j)
      WHERE wm IS NULL OR (p + j) * 5000 - 1 + 60000 > wm GROUP BY m, url, p + j),
z AS (SELECT e, coalesce((SELECT min(m) FROM x WHERE reach >= e * 5000 - 1), (SELECT max(line_no // 1000) FROM access_log)) AS m
      FROM (SELECT DISTINCT e FROM c)),
s AS (SELECT e, m FROM z UNION SELECT c.e, c.m FROM c JOIN z ON c.e = z.e AND c.m > z.m),
k AS (SELECT s.m, s.e, c.url, CAST(sum(n) AS BIGINT) AS cnt FROM s JOIN c ON c.e = s.e AND c.m <= s.m GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY m, e ORDER BY cnt DESC, url) AS rank FROM k)
SELECT m AS micro_batch, make_timestamp(e * 5000 * 1000) AS window_end, CAST(rank AS INTEGER) AS rank, url, cnt
FROM r WHERE rank <= 5
"""

# On-time, late and too-late lines per UTC hour.
LATENESS_SUMMARY_HOURLY_SQL = f"""
SELECT date_trunc('hour', ts) AS hour_start,
       count(*) FILTER (WHERE status = 'on_time') AS on_time,
       count(*) FILTER (WHERE status = 'late') AS late,
       count(*) FILTER (WHERE status = 'too_late') AS too_late
FROM ({LATE_ACCESS_EVENTS_SQL}) WHERE status <> 'malformed' GROUP BY 1
"""

# Requests and distinct addresses per page per UTC hour.
URL_VIEWS_HOURLY_SQL = f"""
SELECT date_trunc('hour', ts) AS hour_start, url, count(*) AS views, count(DISTINCT ip) AS ips
FROM ({_PAGES}) GROUP BY 1, 2
"""
