"""Jobs over the behaviour topic.

The topic's source job stamps event times with an ascending watermark: at each message
the watermark is the largest event time among valid messages that arrived before it.
A window that has already closed under that watermark drops the message. Arrival order
is broker time, then partition, then offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import floor_to, ts_from_seconds
from eventide.operators.arrival import DEFAULT_ROWS_PER_RANGE, prior_max
from eventide.operators.ranking import top_n
from eventide.operators.sliding import sliding_window_aggregate
from eventide.plans.behavior import HOUR, TOP_SLIDE, TOP_WINDOW, VIEW
from eventide.sources.feed import VALID, parse_behavior_messages, render_behavior_messages
from eventide.sources.tables import behavior_feed, user_behavior

ARRIVAL = ["broker_ts", "kafka_partition", "kafka_offset"]
# A message may carry any BIGINT as its time. Seconds beyond this have no timestamp: such
# messages are in no window, and count as this far away for the watermark and for lateness.
FARTHEST_S = 9_000_000_000_000


def near(seconds: str) -> Column:
    """An event time for the watermark, no farther than ``FARTHEST_S``."""
    return F.greatest(F.lit(-FARTHEST_S), F.least(F.lit(FARTHEST_S), F.col(seconds)))


def ingest_behavior_feed(messages: DataFrame) -> DataFrame:
    """Typed, validated messages with status ``valid``, ``malformed`` or ``future``."""
    return parse_behavior_messages(messages)


def valid_with_watermark(messages: DataFrame, rows_per_range: int = DEFAULT_ROWS_PER_RANGE) -> DataFrame:
    """Valid messages with ``wm``: the largest event time of valid messages that arrived earlier."""
    valid = parse_behavior_messages(messages).where(F.col("status") == VALID)
    return prior_max(valid, ARRIVAL, near("epoch_s"), "wm", rows_per_range, sizing=messages.select(ARRIVAL[0]))


def _views(messages: DataFrame, rows_per_range: int) -> DataFrame:
    """Valid views whose time a window can hold, with the watermark of all valid messages."""
    return (valid_with_watermark(messages, rows_per_range)
            .where((F.col("behavior") == VIEW) & F.col("epoch_s").between(-FARTHEST_S, FARTHEST_S)))


def late_feed_messages(messages: DataFrame, size: int = TOP_WINDOW, slide: int = TOP_SLIDE,
                       rows_per_range: int = DEFAULT_ROWS_PER_RANGE) -> DataFrame:
    """How each message fared: ``on_time`` when all its sliding windows were still open,
    ``late`` when some were, ``too_late`` when none; invalid messages keep their status."""
    # Invalid messages ride along with a null time, which never advances the watermark,
    # so the topic is parsed and ordered once for both kinds of message.
    parsed = parse_behavior_messages(messages)
    valid_time = F.when(F.col("status") == VALID, near("epoch_s"))
    marked = prior_max(parsed, ARRIVAL, valid_time, "wm", rows_per_range, sizing=messages.select(ARRIVAL[0]))
    first_end = floor_to(near("epoch_s"), slide) + slide
    last_end = floor_to(near("epoch_s"), slide) + size
    status = (F.when(F.col("status") != VALID, F.col("status"))
              .when(F.col("wm").isNull() | (first_end > F.col("wm")), F.lit("on_time"))
              .when(last_end > F.col("wm"), F.lit("late"))
              .otherwise(F.lit("too_late")))
    return marked.select("kafka_partition", "kafka_offset", status.alias("status"))


def hot_items_from_feed(messages: DataFrame, n: int = 3, size: int = TOP_WINDOW, slide: int = TOP_SLIDE,
                        rows_per_range: int = DEFAULT_ROWS_PER_RANGE) -> DataFrame:
    """Top ``n`` viewed items per sliding window, each message counted only in the windows
    that were still open when it arrived."""
    views = _views(messages, rows_per_range)
    counts = sliding_window_aggregate(views, ["item_id"], "epoch_s", size, slide,
                                      min_end=F.col("wm") + 1, sizing=messages, sparse=True)
    counts = counts.withColumn("window_end", ts_from_seconds("window_end"))
    ranked = top_n(counts, ["window_end"], [F.col("cnt").desc(), F.col("item_id").asc()], n)
    return ranked.select("window_end", "rank", "item_id", "cnt")


def _counted_hourly_views(messages: DataFrame, rows_per_range: int) -> DataFrame:
    views = _views(messages, rows_per_range)
    end = floor_to("epoch_s", HOUR) + HOUR
    return (views.where(F.col("wm").isNull() | (end > F.col("wm")))
            .withColumn("window_end", ts_from_seconds(end)))


def feed_page_views_hourly(messages: DataFrame, rows_per_range: int = DEFAULT_ROWS_PER_RANGE) -> DataFrame:
    """Views per UTC hour, leaving out messages that arrived after their hour closed."""
    return (_counted_hourly_views(messages, rows_per_range)
            .groupBy("window_end").agg(F.count(F.lit(1)).alias("pv")))


def feed_unique_visitors_hourly(messages: DataFrame, rows_per_range: int = DEFAULT_ROWS_PER_RANGE) -> DataFrame:
    """Distinct viewing users per UTC hour among messages counted in time."""
    return (_counted_hourly_views(messages, rows_per_range)
            .groupBy("window_end").agg(F.countDistinct("user_id").alias("uv")))


def publish_behavior_to_feed(log: DataFrame) -> DataFrame:
    """Behaviour rows rendered as topic message values."""
    return render_behavior_messages(log)


def run_ingest_behavior_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_behavior_feed(behavior_feed(spark, tables_dir))


def run_late_feed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_feed_messages(behavior_feed(spark, tables_dir))


def run_hot_items_from_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hot_items_from_feed(behavior_feed(spark, tables_dir))


def run_feed_page_views_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_page_views_hourly(behavior_feed(spark, tables_dir))


def run_feed_unique_visitors_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_unique_visitors_hourly(behavior_feed(spark, tables_dir))


def run_publish_behavior_to_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return publish_behavior_to_feed(user_behavior(spark, tables_dir))
