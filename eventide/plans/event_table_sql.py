"""Reference SQL (DuckDB dialect) for the event table, over a view named ``user_behavior``."""

# Each event once, with its earliest arrival and the first category named for it.
BEHAVIOR_LOG_DEDUPLICATED_SQL = """
SELECT user_id, item_id, arg_min(category_id, seq) FILTER (WHERE category_id IS NOT NULL) AS category_id, behavior, epoch_s,
       min(seq) AS seq, count(*) AS copies
FROM user_behavior WHERE epoch_s IS NOT NULL GROUP BY user_id, item_id, behavior, epoch_s
"""
