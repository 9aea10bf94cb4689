"""What shoppers do over time: visits, the way from view to purchase, and what is bought together.

Rows are ``user_id, item_id, behavior, epoch_s`` of the behaviour log; rows without a time are
left out. Everything goes by event time, so arrival order and repeated deliveries of a row
change nothing but the plain event counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.time import floor_to, ts_from_seconds, utc_day_from_seconds
from eventide.operators.ranking import top_n
from eventide.plans.behavior import VIEW
from eventide.session import spread
from eventide.sources.tables import user_behavior

CART, BUY = "cart", "buy"
IDLE_S = 1800            # a session ends after so many seconds without activity
BLOCK_S = 86_400         # a user's events are searched day by day
COMPANIONS = 5
BASKET_BLOCK = 1000      # items of a basket that are paired in one group


def user_sessions(log: DataFrame, idle_s: int = IDLE_S, block_s: int = BLOCK_S) -> DataFrame:
    """Events of each user grouped into sessions that end after ``idle_s`` without activity.

    Sessions are found within (user, day) blocks, so a user who never stops is spread over as
    many tasks as days. Then one row per block tells where its first session really began.
    """
    size = log.count()
    # As a struct, an unknown user equals itself in joins.
    rows = log.where(F.col("epoch_s").isNotNull()).select(
        F.struct("user_id").alias("_user"), floor_to("epoch_s", block_s).alias("_blk"), "item_id", "behavior", "epoch_s")
    block = ["_user", "_blk"]
    in_order = Window.partitionBy(*block).orderBy("epoch_s")
    opens = F.coalesce(F.col("epoch_s") - F.col("_before") > idle_s, F.lit(True))
    parts = (spread(rows, block, size).withColumn("_before", F.lag("epoch_s").over(in_order))
             .withColumn("start_s", F.max(F.when(opens, F.col("epoch_s"))).over(in_order))
             .groupBy(*block, "start_s", "item_id")
             .agg(F.max("epoch_s").alias("end_s"), F.count(F.lit(1)).alias("events"),
                  F.count_if(F.col("behavior") == VIEW).alias("views"),
                  F.count_if(F.col("behavior") == BUY).alias("purchases")))

    blocks = parts.groupBy(*block).agg(F.min("start_s").alias("first"), F.max("start_s").alias("last"),
                                       F.max("end_s").alias("end"))
    in_blocks = Window.partitionBy("_user").orderBy("_blk")
    goes_on = F.coalesce(F.col("first") - F.lag("end").over(in_blocks) <= idle_s, F.lit(False))
    began = F.last(F.when(~F.col("goes_on") | (F.col("first") < F.col("last")), F.col("last")), ignorenulls=True)
    blocks = (spread(blocks, ["_user"], size).withColumn("goes_on", goes_on)
              .withColumn("began", began.over(in_blocks.rowsBetween(Window.unboundedPreceding, -1)))
              .where("goes_on").select(*block, "first", "began"))

    whole = (parts.join(blocks.hint("merge"), block, "left")
             .withColumn("start_s", F.when(F.col("start_s") == F.col("first"), F.col("began")).otherwise(F.col("start_s"))))
    items = (spread(whole, ["_user", "start_s"], size).groupBy("_user", "start_s", "item_id")
             .agg(F.max("end_s").alias("end_s"), *[F.sum(c).alias(c) for c in ("events", "views", "purchases")]))
    return (items.groupBy("_user", "start_s")
            .agg(F.max("end_s").alias("end_s"), *[F.sum(c).alias(c) for c in ("events", "views", "purchases")],
                 F.count("item_id").alias("items"))
            .select("_user.user_id", ts_from_seconds("start_s").alias("session_start"),
                    ts_from_seconds("end_s").alias("session_end"), "events", "views", "purchases", "items"))


def item_purchase_funnel(log: DataFrame) -> DataFrame:
    """For each viewed item, how many viewers put it in the cart and bought it from their first view on.

    A step was taken after the first view if the last time it was taken is not before it, so
    one aggregate per (item, user) settles all steps.
    """
    def at(kind: str) -> Column:
        return F.when(F.col("behavior") == kind, F.col("epoch_s"))

    steps = (log.where(F.col("epoch_s").isNotNull() & F.col("behavior").isin(VIEW, CART, BUY)).groupBy("item_id", "user_id")
             .agg(F.min(at(VIEW)).alias("viewed"), F.max(at(CART)).alias("carted"), F.max(at(BUY)).alias("bought")))
    return (steps.where(F.col("viewed").isNotNull()).groupBy("item_id")
            .agg(F.count(F.lit(1)).alias("viewers"), F.count_if(F.col("carted") >= F.col("viewed")).alias("carted"),
                 F.count_if(F.col("bought") >= F.col("viewed")).alias("bought"))
            .withColumn("conversion", F.col("bought") / F.col("viewers")))


def items_bought_together(log: DataFrame, n: int = COMPANIONS, basket_block: int = BASKET_BLOCK) -> DataFrame:
    """For each item, the ``n`` others that were most often bought by the same user on the same day.

    A basket's items are dealt to blocks of about ``basket_block``, and every pair of blocks is
    paired in a group of its own. So the work of a very large basket is spread over many tasks.
    """
    baskets = (log.where((F.col("behavior") == BUY) & F.col("epoch_s").isNotNull())
               .select("user_id", utc_day_from_seconds("epoch_s").alias("day"), "item_id").distinct())
    sizes = baskets.groupBy("user_id", "day").agg(F.ceil(F.count(F.lit(1)) / basket_block).alias("blocks"))
    dealt = (baskets.join(sizes, ["user_id", "day"])
             .withColumn("block", F.pmod(F.xxhash64("item_id"), F.col("blocks")))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))))
    left = dealt.select("user_id", "day", F.col("block").alias("a"), F.col("other").alias("b"), "item_id")
    right = dealt.select("user_id", "day", F.col("other").alias("a"), F.col("block").alias("b"),
                         F.col("item_id").alias("companion_id"))
    pairs = (left.join(right, ["user_id", "day", "a", "b"]).where("item_id < companion_id")
             .groupBy("item_id", "companion_id").agg(F.count(F.lit(1)).alias("baskets")))
    both = pairs.select("item_id", "companion_id", "baskets",
                        F.explode(F.array(F.lit(False), F.lit(True))).alias("turned"))
    both = both.select(F.when(F.col("turned"), F.col("companion_id")).otherwise(F.col("item_id")).alias("item_id"),
                       F.when(F.col("turned"), F.col("item_id")).otherwise(F.col("companion_id")).alias("companion_id"),
                       "baskets")
    ranked = top_n(both, ["item_id"], [F.col("baskets").desc(), F.col("companion_id").asc()], n)
    held = baskets.groupBy("item_id").agg(F.count(F.lit(1)).alias("held"))
    return ranked.join(held, "item_id").select("item_id", "rank", "companion_id", "baskets",
                                               (F.col("baskets") / F.col("held")).alias("confidence"))


def user_retention_daily(log: DataFrame) -> DataFrame:
    """Of the users first seen on a day, how many are active on that day and each later one.

    The log shrinks to one row per user and active day before anything looks at a user as a
    whole, so a busy user weighs no more than the days of the log.
    """
    active = (log.where(F.col("epoch_s").isNotNull())
              .select("user_id", utc_day_from_seconds("epoch_s").alias("day")).distinct())
    seen = active.withColumn("cohort_day", F.min("day").over(Window.partitionBy("user_id")))
    counts = seen.groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("day_number")).agg(
        F.count(F.lit(1)).alias("active_users"))
    users = F.max(F.when(F.col("day_number") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_day"))
    return (counts.withColumn("cohort_users", users)
            .select("cohort_day", "day_number", "cohort_users", "active_users",
                    (F.col("active_users") / F.col("cohort_users")).alias("retention")))


def run_user_retention_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_retention_daily(user_behavior(spark, tables_dir))


def run_user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_sessions(user_behavior(spark, tables_dir))


def run_item_purchase_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return item_purchase_funnel(user_behavior(spark, tables_dir))


def run_items_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    return items_bought_together(user_behavior(spark, tables_dir))
