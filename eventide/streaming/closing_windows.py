"""Sliding counts over a stream in arrival order, each window written once, when it closes.

Spark's own watermark moves between micro-batches. The jobs here judge every row by the
rows before it, also within a micro-batch: the batch's running maximum is continued from the
largest time of earlier batches. Counts of windows that are still open pass from batch to
batch in a small table, so a batch reads and writes open windows only.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.functions.time import ts_from_millis, ts_from_seconds
from eventide.operators.arrival import prior_max
from eventide.operators.sliding import sliding_window_aggregate
from eventide.plans.ads import PROVINCE_SLIDE, PROVINCE_WINDOW
from eventide.plans.marketing import CHANNEL_SLIDE_MS, CHANNEL_WINDOW_MS, counted_events
from eventide.sources.tables import ad_clicks, marketing_events
from eventide.streaming.ads_stream import cap_batch
from eventide.streaming.runner import batch_folder, newest_batch, previous_batch, replay, start


def start_closing_counts(rows: DataFrame, out_root: str, checkpoint_path: str, keys: Sequence[str], time_col: str,
                         size: int, slide: int, select: Callable[[DataFrame, int, int | None], DataFrame],
                         **trigger) -> StreamingQuery:
    """Count the rows that ``select`` keeps per key and sliding window.

    Every row moves the watermark ``wm``, the largest ``time_col`` of rows with a smaller
    ``seq``, and counts in the windows that end after it. ``select`` gets a batch with ``wm``,
    the batch's number and the largest time so far. Closed windows go to ``counts``, those
    still open to ``open``, both under ``out_root``.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        carried = previous_batch(spark, f"{out_root}/carry", batch_id)
        before = carried.first()["newest"] if carried is not None else None
        marked = prior_max(batch, ["seq"], F.col(time_col), "wm")
        if before is not None:
            marked = marked.withColumn("wm", F.greatest("wm", F.lit(before)))
        marked = marked.persist()
        newest = marked.agg(F.max(F.greatest(time_col, "wm"))).first()[0]
        newest = before if newest is None else newest
        counts = sliding_window_aggregate(select(marked, batch_id, newest), keys, time_col, size, slide,
                                          min_end=F.col("wm") + 1)
        still_open = previous_batch(spark, f"{out_root}/open", batch_id)
        if still_open is not None:
            counts = counts.unionByName(still_open)
        counts = counts.groupBy(*keys, "window_start", "window_end").agg(F.sum("cnt").alias("cnt")).persist()
        closed = F.lit(newest is not None) & (F.col("window_end") <= F.lit(newest))
        counts.where(closed).write.mode("overwrite").parquet(batch_folder(f"{out_root}/counts", batch_id))
        counts.where(~F.coalesce(closed, F.lit(False))).write.mode("overwrite").parquet(
            batch_folder(f"{out_root}/open", batch_id))
        spark.createDataFrame([(newest,)], "newest long").write.mode("overwrite").parquet(
            batch_folder(f"{out_root}/carry", batch_id))
        counts.unpersist()
        marked.unpersist()

    return start(rows, write, checkpoint_path, **trigger)


def read_counts(spark: SparkSession, out_root: str) -> DataFrame:
    """Counts of all windows: the closed ones as written, the open ones as they stand."""
    closed = spark.read.parquet(f"{out_root}/counts").drop("batch_id")
    return closed.unionByName(newest_batch(spark, f"{out_root}/open"))


def start_capped_province_counts(clicks: DataFrame, out_root: str, checkpoint_path: str, size: int = PROVINCE_WINDOW,
                                 slide: int = PROVINCE_SLIDE, **trigger) -> StreamingQuery:
    """Clicks per province and sliding window after the daily click cap.

    The watermark is taken before the cap: a dropped click still closes windows. Late clicks
    use up the cap too. Warnings go to ``blacklist`` under ``out_root``.
    """
    return start_closing_counts(clicks, out_root, checkpoint_path, ["province"], "epoch_s", size, slide,
                                lambda batch, batch_id, newest: cap_batch(batch, batch_id, newest, out_root), **trigger)


def start_marketing_total(events: DataFrame, out_root: str, checkpoint_path: str, size_ms: int = CHANNEL_WINDOW_MS,
                          slide_ms: int = CHANNEL_SLIDE_MS, **trigger) -> StreamingQuery:
    """All marketing events but uninstalls per sliding window; every event moves the watermark."""
    return start_closing_counts(events, out_root, checkpoint_path, [], "epoch_ms", size_ms, slide_ms,
                                lambda batch, batch_id, newest: counted_events(batch), **trigger)


def run_capped_ad_clicks_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks per province that passed the cap, from the click log replayed as a stream."""
    root = replay(ad_clicks(spark, tables_dir), "seq", lambda rows, root: start_capped_province_counts(
        rows, root, f"{root}/checkpoint", available_now=True))
    return read_counts(spark, root).select(ts_from_seconds("window_end").alias("window_end"), "province", "cnt")


def run_marketing_total_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Marketing events per window, from the event log replayed as a stream."""
    root = replay(marketing_events(spark, tables_dir), "seq", lambda rows, root: start_marketing_total(
        rows, root, f"{root}/checkpoint", available_now=True))
    return read_counts(spark, root).select(
        ts_from_millis("window_start").alias("window_start"), ts_from_millis("window_end").alias("window_end"),
        F.lit("total").alias("channel"), "cnt")
