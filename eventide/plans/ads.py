"""Regional ad clicks and the daily click cap.

Clicks are ``user_id, ad_id, province, city, epoch_s, seq``. The cap passes each user's
first ``cap`` clicks on an ad per UTC day, in arrival order, and blacklists the pair at
the first click over it; counts reset at each UTC midnight of event time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import ts_from_seconds, utc_day_from_seconds
from eventide.operators.cap import cap_crossings, within_cap
from eventide.operators.ranking import top_n
from eventide.operators.sliding import sliding_window_aggregate
from eventide.sources.tables import ad_clicks

PROVINCE_WINDOW = 3600   # 1 h, seconds
PROVINCE_SLIDE = 5       # 5 s
DAILY_CAP = 100
BLACKLIST_MESSAGE = "Click over 100 times today."
CAP_GROUP = ["user_id", "ad_id", "_day"]
ARRIVAL = ["seq"]


def ad_clicks_by_province(clicks: DataFrame, size: int = PROVINCE_WINDOW, slide: int = PROVINCE_SLIDE,
                          sizing: DataFrame | None = None) -> DataFrame:
    """Clicks per province (null is a province of its own) and sliding window."""
    counts = sliding_window_aggregate(clicks.select("province", "epoch_s"), ["province"], "epoch_s", size, slide,
                                      sizing=sizing)
    return counts.select(ts_from_seconds("window_end").alias("window_end"), "province", "cnt")


def _with_day(clicks: DataFrame) -> DataFrame:
    return clicks.withColumn("_day", utc_day_from_seconds("epoch_s"))


def ad_clicks_within_cap(clicks: DataFrame, cap: int = DAILY_CAP) -> DataFrame:
    """The clicks that pass the cap, all columns unchanged."""
    return within_cap(_with_day(clicks), CAP_GROUP, ARRIVAL, cap).drop("_day")


def ad_blacklist(clicks: DataFrame, cap: int = DAILY_CAP, message: str = BLACKLIST_MESSAGE) -> DataFrame:
    """One warning per (user, ad, day) whose clicks exceed the cap, at the first click over it."""
    over = cap_crossings(_with_day(clicks), CAP_GROUP, ARRIVAL, cap)
    return over.select("user_id", "ad_id", F.col("_day").alias("day"), ts_from_seconds("epoch_s").alias("ts"),
                       "seq", F.lit(message).alias("message"))


def capped_ad_clicks_by_province(clicks: DataFrame, cap: int = DAILY_CAP, size: int = PROVINCE_WINDOW,
                                 slide: int = PROVINCE_SLIDE) -> DataFrame:
    """Clicks per province and sliding window, counting only clicks that pass the cap."""
    return ad_clicks_by_province(ad_clicks_within_cap(clicks, cap), size, slide, sizing=clicks)


def top_ads_by_province_daily(clicks: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` most clicked ads per province and UTC day, with their distinct users."""
    counts = (clicks.where(F.col("province").isNotNull())
              .groupBy(utc_day_from_seconds("epoch_s").alias("day"), "province", "ad_id")
              .agg(F.count(F.lit(1)).alias("cnt"), F.countDistinct("user_id").alias("users")))
    ranked = top_n(counts, ["day", "province"], [F.col("cnt").desc(), F.col("ad_id").asc()], n)
    return ranked.select("day", "province", "rank", "ad_id", "cnt", "users")


def daily_cap_summary(clicks: DataFrame, cap: int = DAILY_CAP) -> DataFrame:
    """Per UTC day: clicks, clicks passed and dropped by the cap, blacklisted pairs and the
    largest pair's clicks. Only per-pair counts are needed, so no click is ordered."""
    pairs = (_with_day(clicks).groupBy(*CAP_GROUP).agg(F.count(F.lit(1)).alias("n")))
    return (pairs.groupBy(F.col("_day").alias("day"))
            .agg(F.sum("n").alias("clicks"),
                 F.sum(F.least(F.col("n"), F.lit(cap))).alias("passed"),
                 F.count(F.when(F.col("n") > cap, 1)).alias("blacklisted"),
                 F.max("n").alias("top_group_clicks"))
            .select("day", "clicks", "passed", (F.col("clicks") - F.col("passed")).alias("dropped"),
                    "blacklisted", "top_group_clicks"))


def run_ad_clicks_by_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ad_clicks_by_province(ad_clicks(spark, tables_dir))


def run_ad_clicks_within_cap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ad_clicks_within_cap(ad_clicks(spark, tables_dir))


def run_ad_blacklist(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ad_blacklist(ad_clicks(spark, tables_dir))


def run_capped_ad_clicks_by_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    return capped_ad_clicks_by_province(ad_clicks(spark, tables_dir))


def run_top_ads_by_province_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_ads_by_province_daily(ad_clicks(spark, tables_dir))


def run_daily_cap_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_cap_summary(ad_clicks(spark, tables_dir))
