"""Streaming jobs over the behaviour topic.

``start_feed_ingest`` types every message and routes it to the typed table or to
quarantine. ``start_hot_items_from_feed`` and ``start_feed_hourly`` count views in event
time under the topic's watermark (the largest event time seen so far, with no delay):
a window closes once the watermark passes its end, is emitted once, and messages for
closed windows are dropped. Spark moves the watermark between micro-batches, so the
batch forms in ``eventide.plans.feed`` state the exact per-message result.

``start_visits`` judges each message by those before it, also within a micro-batch, and keeps
the visitors of open hours in a small table that passes from batch to batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.functions.bitmap import DEFAULT_BITS, bitmap_offset
from eventide.functions.time import floor_to, ts_from_seconds
from eventide.operators.arrival import order_ranges, prior_max, running_total
from eventide.operators.ranking import top_n
from eventide.plans.behavior import HOUR, VIEW
from eventide.plans.feed import ARRIVAL, FARTHEST_S, near
from eventide.sources.feed import VALID, parse_behavior_messages
from eventide.sources.tables import behavior_feed
from eventide.streaming.runner import batch_folder, previous_batch, replay, start


def start_feed_ingest(messages: DataFrame, typed_path: str, quarantine_path: str, checkpoint_path: str,
                      **trigger) -> StreamingQuery:
    """Write valid messages as typed rows and the others, with position and raw value, to quarantine.

    Each micro-batch writes its own folder in both outputs, replaced if the batch is
    replayed after a restart, so every message is written once.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_behavior_messages(batch, keep_value=True).persist()
        (parsed.where(F.col("status") == VALID).drop("value", "status")
         .write.mode("overwrite").parquet(batch_folder(typed_path, batch_id)))
        (parsed.where(F.col("status") != VALID)
         .select("kafka_partition", "kafka_offset", "broker_ts", "value", "status")
         .write.mode("overwrite").parquet(batch_folder(quarantine_path, batch_id)))
        parsed.unpersist()

    return start(messages, write, checkpoint_path, **trigger)


def valid_messages(messages: DataFrame) -> DataFrame:
    """Valid messages with their event time, under the topic's zero-delay watermark.

    Every valid message moves the watermark, views or not. Jobs therefore count views with
    a condition: a filter would be pushed below the watermark and hold it back.
    """
    parsed = parse_behavior_messages(messages)
    return (parsed.where((F.col("status") == VALID) & F.col("epoch_s").between(-FARTHEST_S, FARTHEST_S))
            .select(F.timestamp_seconds("epoch_s").alias("ts"), "item_id", "user_id",
                    F.coalesce(F.col("behavior") == VIEW, F.lit(False)).alias("is_view"))
            .withWatermark("ts", "0 seconds"))


def hot_item_counts_stream(messages: DataFrame, size: str = "1 hour", slide: str = "5 minutes") -> DataFrame:
    """Views per item and sliding window, emitted once per window when it closes."""
    return (valid_messages(messages).groupBy(F.window("ts", size, slide), "item_id")
            .agg(F.count_if("is_view").alias("cnt")).where("cnt > 0"))


def start_hot_items_from_feed(messages: DataFrame, rankings_path: str, checkpoint_path: str, n: int = 3,
                              **trigger) -> StreamingQuery:
    """Append the top ``n`` items of every closed window to the rankings table."""
    def write(batch: DataFrame, batch_id: int) -> None:
        counts = batch.select(F.col("window.end").alias("window_end"), "item_id", "cnt")
        ranked = top_n(counts, ["window_end"], [F.col("cnt").desc(), F.col("item_id").asc()], n)
        ranked.select("window_end", "rank", "item_id", "cnt").write.mode("overwrite").parquet(
            batch_folder(rankings_path, batch_id))

    return start(hot_item_counts_stream(messages), write, checkpoint_path, **trigger)


def feed_hourly_stream(messages: DataFrame, distinct_users: bool = False) -> DataFrame:
    """Views (or distinct viewing users) per UTC hour, emitted once per hour when it closes."""
    rows = valid_messages(messages).withColumn("hour", F.window("ts", "1 hour"))
    if distinct_users:
        rows = rows.dropDuplicates(["hour", "user_id", "is_view"])
    out = rows.groupBy("hour").agg(F.count_if("is_view").alias("n")).where("n > 0")
    return out.select(F.col("hour.end").alias("window_end"), F.col("n").alias("uv" if distinct_users else "pv"))


def start_feed_hourly(messages: DataFrame, out_path: str, checkpoint_path: str, distinct_users: bool = False,
                      **trigger) -> StreamingQuery:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_folder(out_path, batch_id))

    return start(feed_hourly_stream(messages, distinct_users), write, checkpoint_path, **trigger)


def start_visits(messages: DataFrame, out_root: str, checkpoint_path: str, bits: int = DEFAULT_BITS,
                 **trigger) -> StreamingQuery:
    """Part the views of every UTC hour into first visits and repeats, by the visitors' bitmap.

    Under ``out_root``: ``first`` has each hour's first view per bit, with the hour's visitor
    count after it; ``repeats`` the other views; ``quarantine`` the messages that are not valid.
    A view counts while its hour ends after the largest time of all valid messages before
    it. ``visitors`` holds the bits of hours that are still open; closed hours leave it.
    """
    position = [F.col(c) for c in ARRIVAL]

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        carried = previous_batch(spark, f"{out_root}/carry", batch_id)
        before = carried.first()["newest"] if carried is not None else None
        parsed = parse_behavior_messages(batch, keep_value=True).persist()
        (parsed.where(F.col("status") != VALID).select(*ARRIVAL, "value", "status")
         .write.mode("overwrite").parquet(batch_folder(f"{out_root}/quarantine", batch_id)))
        valid = parsed.where(F.col("status") == VALID)
        largest = valid.agg(F.max(near("epoch_s"))).first()[0]
        newest = max((v for v in (before, largest) if v is not None), default=None)
        marked = prior_max(valid, ARRIVAL, near("epoch_s"), "wm")
        end = floor_to("epoch_s", HOUR) + HOUR
        views = (marked.where((F.col("behavior") == VIEW) & F.col("epoch_s").between(-FARTHEST_S, FARTHEST_S))
                 .withColumn("end_s", end).withColumn("bit", bitmap_offset("user_id", bits))
                 .where(F.coalesce(F.col("end_s") > F.greatest("wm", F.lit(before).cast("long")), F.lit(True))).persist())
        first = views.groupBy("end_s", "bit").agg(F.min(F.struct(*position, "user_id", "epoch_s")).alias("first"))
        known = previous_batch(spark, f"{out_root}/visitors", batch_id)
        counted = None
        if known is not None:
            first = first.join(known, ["end_s", "bit"], "left_anti")
            counted = known.groupBy("end_s").agg(F.count(F.lit(1)).alias("earlier"))
        first = first.persist()
        places = first.select("end_s", "bit", *[F.col(f"first.{c}").alias(f"_{c}") for c in ARRIVAL[1:]])
        is_first = (F.col("kafka_partition") == F.col("_kafka_partition")) & (F.col("kafka_offset") == F.col("_kafka_offset"))
        repeats = views.join(places, ["end_s", "bit"], "left").where(~F.coalesce(is_first, F.lit(False)))
        (repeats.select("kafka_partition", "kafka_offset", ts_from_seconds("end_s").alias("window_end"), "user_id",
                        ts_from_seconds("epoch_s").alias("ts"))
         .write.mode("overwrite").parquet(batch_folder(f"{out_root}/repeats", batch_id)))
        visits = running_total(first.select("end_s", "first.*"), ["end_s"], ARRIVAL, F.lit(1).cast("long"), "uv",
                               order_ranges(batch, ARRIVAL[0]))
        if counted is not None:
            visits = visits.join(counted, "end_s", "left").withColumn("uv", F.col("uv") + F.coalesce("earlier", F.lit(0)))
        (visits.select("kafka_partition", "kafka_offset", ts_from_seconds("end_s").alias("window_end"), "user_id",
                       ts_from_seconds("epoch_s").alias("ts"), "uv")
         .write.mode("overwrite").parquet(batch_folder(f"{out_root}/first", batch_id)))
        visitors = first.select("end_s", "bit")
        if known is not None:
            visitors = visitors.unionByName(known)
        (visitors.where(F.col("end_s") > F.lit(newest).cast("long"))
         .write.mode("overwrite").parquet(batch_folder(f"{out_root}/visitors", batch_id)))
        spark.createDataFrame([(newest,)], "newest long").write.mode("overwrite").parquet(
            batch_folder(f"{out_root}/carry", batch_id))
        for frame in (first, views, parsed):
            frame.unpersist()

    return start(messages, write, checkpoint_path, **trigger)


def run_feed_repeat_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views by visitors already seen in their hour, from the topic replayed as a stream."""
    root = replay(behavior_feed(spark, tables_dir), ARRIVAL[0], lambda rows, root: start_visits(
        rows, root, f"{root}/checkpoint", available_now=True))
    return spark.read.parquet(f"{root}/repeats").drop("batch_id")
