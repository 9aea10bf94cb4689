"""Trending items and traffic over the behaviour log.

Rows are ``user_id, item_id, category_id, behavior, epoch_s, seq``. A view is a row whose
behaviour is exactly ``pv``. Every job keeps repeated and late rows: the log is the
record of what happened, and window results must not depend on arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.bitmap import DEFAULT_BITS, bitmap_offset
from eventide.functions.text import leaderboard_text
from eventide.functions.time import floor_to, ts_from_seconds, utc_day_from_seconds
from eventide.operators.arrival import order_ranges, running_total
from eventide.operators.ranking import top_n
from eventide.operators.sliding import sliding_window_aggregate
from eventide.session import spread
from eventide.sources.tables import user_behavior

HOUR = 3600
TOP_WINDOW = 3600      # trending window length, seconds
TOP_SLIDE = 300        # trending window slide, seconds
VIEW = "pv"
BUY = "buy"


def views(log: DataFrame) -> DataFrame:
    """Rows that are page views with a known event time."""
    return log.where((F.col("behavior") == VIEW) & F.col("epoch_s").isNotNull())


def _with_window_times(df: DataFrame) -> DataFrame:
    return (df.withColumn("window_start", ts_from_seconds("window_start"))
            .withColumn("window_end", ts_from_seconds("window_end")))


def item_view_counts_sliding(log: DataFrame, size: int = TOP_WINDOW, slide: int = TOP_SLIDE) -> DataFrame:
    """Views of every item in every sliding window that holds one."""
    counts = sliding_window_aggregate(views(log).select("item_id", "epoch_s"), ["item_id"], "epoch_s", size, slide,
                                      sizing=log, sparse=True)
    return _with_window_times(counts).select("window_start", "window_end", "item_id", "cnt")


def hot_items(log: DataFrame, n: int = 3, size: int = TOP_WINDOW, slide: int = TOP_SLIDE) -> DataFrame:
    """The ``n`` most viewed items per sliding window, ranked by views then item id."""
    counts = item_view_counts_sliding(log, size, slide)
    ranked = top_n(counts, ["window_end"], [F.col("cnt").desc(), F.col("item_id").asc()], n)
    return ranked.select("window_end", "rank", "item_id", "cnt")


def item_leaderboard_text(log: DataFrame, n: int = 3, size: int = TOP_WINDOW, slide: int = TOP_SLIDE) -> DataFrame:
    """One printable leaderboard per window of the hot-items ranking."""
    return leaderboard_text(hot_items(log, n, size, slide), "window_end", "item_id", "item_id", "pv")


def item_window_mean_time(log: DataFrame, size: int = TOP_WINDOW, slide: int = TOP_SLIDE) -> DataFrame:
    """Views and mean event time (epoch seconds) of each item per sliding window."""
    counts = sliding_window_aggregate(views(log).select("item_id", "epoch_s"), ["item_id"], "epoch_s",
                                      size, slide, sums={"total_s": F.col("epoch_s")}, sizing=log,
                                      sparse=True)
    return (_with_window_times(counts)
            .select("window_end", "item_id", "cnt",
                    (F.col("total_s").cast("double") / F.col("cnt").cast("double")).alias("mean_epoch_s")))


def hot_categories(log: DataFrame, n: int = 3, size: int = TOP_WINDOW, slide: int = TOP_SLIDE) -> DataFrame:
    """The ``n`` most viewed categories per sliding window; rows without a category are left out."""
    rows = views(log).where(F.col("category_id").isNotNull()).select("category_id", "epoch_s")
    counts = _with_window_times(sliding_window_aggregate(rows, ["category_id"], "epoch_s", size, slide, sizing=log))
    ranked = top_n(counts, ["window_end"], [F.col("cnt").desc(), F.col("category_id").asc()], n)
    return ranked.select("window_end", "rank", "category_id", "cnt")


def top_purchased_items_daily(log: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most purchased items per UTC day."""
    buys = log.where((F.col("behavior") == BUY) & F.col("epoch_s").isNotNull())
    counts = (buys.groupBy(utc_day_from_seconds("epoch_s").alias("day"), "item_id")
              .agg(F.count(F.lit(1)).alias("cnt")))
    ranked = top_n(counts, ["day"], [F.col("cnt").desc(), F.col("item_id").asc()], n)
    return ranked.select("day", "rank", "item_id", "cnt")


def behavior_counts_hourly(log: DataFrame) -> DataFrame:
    """Events and distinct users per behaviour value (as stored, null included) per UTC hour."""
    rows = log.where(F.col("epoch_s").isNotNull())
    return (rows.groupBy(ts_from_seconds(floor_to("epoch_s", HOUR)).alias("hour_start"), "behavior")
            .agg(F.count(F.lit(1)).alias("events"), F.countDistinct("user_id").alias("users")))


def _hourly_views(log: DataFrame) -> DataFrame:
    return views(log).withColumn("window_end", ts_from_seconds(floor_to("epoch_s", HOUR) + HOUR))


def item_category_share_hourly(log: DataFrame) -> DataFrame:
    """Views per category per UTC hour and the category's share of the hour's views,
    among views with a known category. The hour's total is summed over its category
    counts, so only one row per (hour, category) moves after the map-side count."""
    rows = views(log).where(F.col("category_id").isNotNull())
    counts = (rows.groupBy(ts_from_seconds(floor_to("epoch_s", HOUR)).alias("hour_start"), "category_id")
              .agg(F.count(F.lit(1)).alias("views")))
    total = F.sum("views").over(Window.partitionBy("hour_start"))
    return counts.select("hour_start", "category_id", "views",
                         (F.col("views").cast("double") / total.cast("double")).alias("share"))


def page_views_hourly(log: DataFrame) -> DataFrame:
    """Views per UTC hour."""
    return _hourly_views(log).groupBy("window_end").agg(F.count(F.lit(1)).alias("pv"))


def unique_visitors_hourly(log: DataFrame) -> DataFrame:
    """Exact distinct viewing users per UTC hour."""
    return _hourly_views(log).groupBy("window_end").agg(F.countDistinct("user_id").alias("uv"))


def bloom_visitors_hourly(log: DataFrame, bits: int = DEFAULT_BITS) -> DataFrame:
    """Viewing users per UTC hour as counted by a one-hash bitmap of ``bits`` bits.

    The count is the number of distinct bitmap offsets, which equals the bits a
    bitmap would have set; it never exceeds the exact count.
    """
    return (_hourly_views(log).groupBy("window_end")
            .agg(F.countDistinct(bitmap_offset("user_id", bits)).alias("uv")))


def approx_unique_visitors_hourly(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Views and a HyperLogLog++ estimate of distinct viewing users per UTC hour.

    The sketch has a fixed size per window whatever the number of users, and is merged
    map-side, so an hour with a billion views costs the same memory as one with ten.
    """
    return (_hourly_views(log).groupBy("window_end")
            .agg(F.count(F.lit(1)).alias("pv"),
                 F.approx_count_distinct("user_id", rsd).cast("double").alias("uv_estimate")))


def traffic_hourly(log: DataFrame, bits: int = DEFAULT_BITS) -> DataFrame:
    """Hourly report: events, views, exact and bitmap visitors, and buyers."""
    kind = lambda wanted: F.count(F.when(F.col("behavior") == wanted, F.lit(1)))
    # One row per hour and user first, then one per hour and bitmap offset, which users can
    # share: distinct users and offsets are then plain counts. Both steps are dealt by number,
    # as tasks that Spark merges would hold millions of users at once.
    size = log.count()
    rows = (log.where(F.col("epoch_s").isNotNull())
            .select(ts_from_seconds(floor_to("epoch_s", HOUR) + HOUR).alias("window_end"), "user_id", "behavior"))
    users = (spread(rows, ["window_end", "user_id"], size).groupBy("window_end", "user_id")
             .agg(F.count(F.lit(1)).alias("events"), kind(VIEW).alias("views"), kind(BUY).alias("buys"))
             .withColumn("_off", bitmap_offset("user_id", bits)))
    known = F.col("user_id").isNotNull()
    offsets = (spread(users, ["window_end", "_off"], size).groupBy("window_end", "_off")
               .agg(F.sum("events").alias("events"), F.sum("views").alias("pv"),
                    F.count_if((F.col("views") > 0) & known).alias("uv"),
                    F.count_if((F.col("buys") > 0) & known).alias("buyers")))
    return (offsets.groupBy("window_end")
            .agg(F.sum("events").alias("events"), F.sum("pv").alias("pv"), F.sum("uv").alias("uv"),
                 F.count_if(F.col("uv") > 0).alias("bloom_uv"), F.sum("buyers").alias("buyers")))


def _first_visits(hourly: DataFrame) -> DataFrame:
    """One row per (hour, bitmap offset): its earliest view in arrival order."""
    first = F.min(F.struct("seq", "user_id", "epoch_s")).alias("_first")
    return (hourly.groupBy("window_end", "_off").agg(first)
            .select("window_end", "_off", F.col("_first.seq").alias("seq"),
                    F.col("_first.user_id").alias("user_id"), F.col("_first.epoch_s").alias("epoch_s")))


def _hourly_offsets(log: DataFrame, bits: int) -> DataFrame:
    return (_hourly_views(log).select("window_end", "user_id", "epoch_s", "seq")
            .withColumn("_off", bitmap_offset("user_id", bits)))


def running_visitors(log: DataFrame, bits: int = DEFAULT_BITS, rows_per_range: int = 1 << 20) -> DataFrame:
    """Each first visit of a bitmap offset within its UTC hour, in arrival order, with the
    running number of visitors of that hour up to and including it.

    First visits come from a per-(hour, offset) minimum, which is aggregated map-side; the
    running number is a distributed running count over arrival order.
    """
    first = _first_visits(_hourly_offsets(log, bits))
    counted = running_total(first, ["window_end"], "seq", F.lit(1).cast("long"), "uv",
                            order_ranges(log, "seq", rows_per_range))
    return counted.select("window_end", "user_id", "seq", ts_from_seconds("epoch_s").alias("ts"), "uv")


def repeat_visits(log: DataFrame, bits: int = DEFAULT_BITS) -> DataFrame:
    """Every view whose bitmap offset was already seen earlier in the same UTC hour.

    Of identical copies that share an arrival position, the first is the visit and the
    others are repeats. Copies are collapsed into a multiplicity before the join with the
    first visits, and expanded again after it.
    """
    rows = _hourly_offsets(log, bits)
    copies = (rows.groupBy("window_end", "_off", "seq", "user_id", "epoch_s")
              .agg(F.count(F.lit(1)).alias("_copies")))
    first = _first_visits(rows).select("window_end", "_off", F.col("seq").alias("_first_seq"))
    joined = copies.join(first, ["window_end", "_off"], "inner")
    repeats = F.when(F.col("seq") == F.col("_first_seq"), F.col("_copies") - 1).otherwise(F.col("_copies"))
    return (joined.withColumn("_repeats", repeats).where(F.col("_repeats") > 0)
            .select("window_end", "user_id", "seq", ts_from_seconds("epoch_s").alias("ts"),
                    F.explode(F.array_repeat(F.lit(0), F.col("_repeats").cast("int"))).alias("_r"))
            .drop("_r"))


def visitor_count_updates(log: DataFrame, bits: int = DEFAULT_BITS, rows_per_range: int = 1 << 20) -> DataFrame:
    """The update an early-firing visitor counter emits at every view: the hour, the view's
    arrival position, time and user, whether it is a first visit, and the hour's visitor
    count after it. The last update of an hour equals its bitmap visitor count.
    """
    rows = _hourly_offsets(log, bits)
    copies = (rows.groupBy("window_end", "_off", "seq", "user_id", "epoch_s")
              .agg(F.count(F.lit(1)).alias("_copies")))
    first = _first_visits(rows).select("window_end", "_off", F.col("seq").alias("_first_seq"))
    flagged = (copies.join(first, ["window_end", "_off"], "inner")
               .withColumn("_new", (F.col("seq") == F.col("_first_seq")).cast("long")))
    counted = running_total(flagged, ["window_end"], "seq", F.col("_new"), "uv",
                            order_ranges(log, "seq", rows_per_range))
    return (counted.select("*", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies"))).alias("_copy"))
            .select("window_end", "seq", ts_from_seconds("epoch_s").alias("ts"), "user_id",
                    ((F.col("_new") == 1) & (F.col("_copy") == 1)).alias("first_visit"), "uv"))


# ---------------------------------------------------------------------------------------
# Runners over a folder of tables.

def run_hot_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hot_items(user_behavior(spark, tables_dir))


def run_item_view_counts_sliding(spark: SparkSession, tables_dir: str) -> DataFrame:
    return item_view_counts_sliding(user_behavior(spark, tables_dir))


def run_item_leaderboard_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return item_leaderboard_text(user_behavior(spark, tables_dir))


def run_item_window_mean_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return item_window_mean_time(user_behavior(spark, tables_dir))


def run_hot_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hot_categories(user_behavior(spark, tables_dir))


def run_top_purchased_items_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_purchased_items_daily(user_behavior(spark, tables_dir))


def run_behavior_counts_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behavior_counts_hourly(user_behavior(spark, tables_dir))


def run_item_category_share_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return item_category_share_hourly(user_behavior(spark, tables_dir))


def run_page_views_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return page_views_hourly(user_behavior(spark, tables_dir))


def run_unique_visitors_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unique_visitors_hourly(user_behavior(spark, tables_dir))


def run_bloom_visitors_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bloom_visitors_hourly(user_behavior(spark, tables_dir))


def run_approx_unique_visitors_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_unique_visitors_hourly(user_behavior(spark, tables_dir))


def run_traffic_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic_hourly(user_behavior(spark, tables_dir))


def run_running_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return running_visitors(user_behavior(spark, tables_dir))


def run_repeat_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repeat_visits(user_behavior(spark, tables_dir))


def run_visitor_count_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visitor_count_updates(user_behavior(spark, tables_dir))
