"""App marketing activity per channel.

Events are ``user_id, behavior, channel, epoch_ms, seq``. Uninstalls (exactly
``UNINSTALL``) are left out of the channel counts; a null or lower-case behaviour counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import floor_to
from eventide.operators.neighbours import previous_match
from eventide.operators.sliding import sliding_window_aggregate
from eventide.sources.tables import marketing_events

CHANNEL_WINDOW_MS = 3_600_000   # 1 h
CHANNEL_SLIDE_MS = 5_000        # 5 s
DAY_MS = 86_400_000
INSTALL, PURCHASE, UNINSTALL = "INSTALL", "PURCHASE", "UNINSTALL"


def counted_events(events: DataFrame) -> DataFrame:
    """Events other than uninstalls."""
    return events.where(~F.col("behavior").eqNullSafe(F.lit(UNINSTALL)))


def _as_times(df: DataFrame) -> DataFrame:
    return (df.withColumn("window_start", F.timestamp_millis("window_start"))
            .withColumn("window_end", F.timestamp_millis("window_end")))


def marketing_by_channel(events: DataFrame, size_ms: int = CHANNEL_WINDOW_MS,
                         slide_ms: int = CHANNEL_SLIDE_MS) -> DataFrame:
    """Counted events per channel (null is a channel of its own) and sliding window."""
    rows = counted_events(events).select("channel", "epoch_ms")
    counts = sliding_window_aggregate(rows, ["channel"], "epoch_ms", size_ms, slide_ms)
    return _as_times(counts).select("window_start", "window_end", "channel", "cnt")


def marketing_total(events: DataFrame, size_ms: int = CHANNEL_WINDOW_MS,
                    slide_ms: int = CHANNEL_SLIDE_MS) -> DataFrame:
    """Counted events of all channels per sliding window, labelled ``total``."""
    rows = counted_events(events).select("epoch_ms")
    counts = sliding_window_aggregate(rows, [], "epoch_ms", size_ms, slide_ms)
    return _as_times(counts).select("window_start", "window_end", F.lit("total").alias("channel"), "cnt")


def marketing_users_hourly(events: DataFrame) -> DataFrame:
    """Events and distinct users per channel and behaviour (as stored) per UTC hour."""
    return (events.groupBy(F.timestamp_millis(floor_to("epoch_ms", 3_600_000)).alias("hour_start"),
                           "channel", "behavior")
            .agg(F.count(F.lit(1)).alias("events"), F.countDistinct("user_id").alias("users")))


def purchases_by_install_channel(events: DataFrame, block_ms: int = DAY_MS) -> DataFrame:
    """Purchases and buyers per UTC day, credited to the channel of the user's latest install
    before the purchase, however long ago; null when there is none."""
    is_install = (F.col("behavior") == INSTALL) & F.col("channel").isNotNull()
    rows = events.where((F.col("behavior") == PURCHASE) | is_install)
    credited = previous_match(rows, ["user_id"], ["epoch_ms", "seq"], floor_to("epoch_ms", block_ms), is_install,
                              ["channel"], "install").where(F.col("behavior") == PURCHASE)
    return (credited.groupBy(F.to_date(F.timestamp_millis("epoch_ms")).alias("day"), F.col("install.channel").alias("channel"))
            .agg(F.count(F.lit(1)).alias("purchases"), F.countDistinct("user_id").alias("buyers")))


def run_purchases_by_install_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return purchases_by_install_channel(marketing_events(spark, tables_dir))


def run_marketing_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marketing_by_channel(marketing_events(spark, tables_dir))


def run_marketing_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marketing_total(marketing_events(spark, tables_dir))


def run_marketing_users_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marketing_users_hourly(marketing_events(spark, tables_dir))
