"""Sliding-window counts and log ingestion over streams.

Marketing and ad-click counts accept a stream as well as a table: the stream form counts
per key in Spark's event-time windows under a watermark of the source's disorder and
emits each window once it closes. Access lines ingest into a typed table and a separate
malformed output, per micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.plans.marketing import counted_events
from eventide.sources.access_log import MALFORMED, OK, number_lines, parse_access_lines
from eventide.streaming.runner import batch_folder, start


def sliding_counts_stream(rows: DataFrame, key: str, size: str, slide: str, disorder: str) -> DataFrame:
    """Rows per ``key`` and sliding window of a stream with event time ``ts``.

    Rows are first counted per key and tumbling pane one slide wide; the sliding windows
    then sum pane counts. A window holds a pane whole or not at all, so each pane is
    placed by its last instant. Only pane rows, one per key and slide, are copied into
    the ``size / slide`` windows, instead of every event. Both aggregations follow the
    watermark, and a window is emitted once it closes. Rows without an event time belong
    to no window and are left out, as in the batch form.
    """
    panes = (rows.where(F.col("ts").isNotNull()).withWatermark("ts", disorder)
             .groupBy(F.window("ts", slide), key).agg(F.count(F.lit(1)).alias("_n"))
             .select(F.window_time("window").alias("ts"), key, "_n"))
    return panes.groupBy(F.window("ts", size, slide), key).agg(F.sum("_n").alias("cnt"))


def marketing_by_channel_stream(events: DataFrame, size: str = "1 hour", slide: str = "5 seconds",
                                disorder: str = "2 minutes") -> DataFrame:
    """Counted marketing events per channel and sliding window, emitted when the window closes."""
    rows = counted_events(events).withColumn("ts", F.timestamp_millis("epoch_ms"))
    counts = sliding_counts_stream(rows, "channel", size, slide, disorder)
    return counts.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                         "channel", "cnt")


def ad_clicks_by_province_stream(clicks: DataFrame, size: str = "1 hour", slide: str = "5 seconds",
                                 disorder: str = "1 hour") -> DataFrame:
    """Clicks per province and sliding window, emitted when the window closes."""
    rows = clicks.withColumn("ts", F.timestamp_seconds("epoch_s"))
    counts = sliding_counts_stream(rows, "province", size, slide, disorder)
    return counts.select(F.col("window.end").alias("window_end"), "province", "cnt")


def start_window_counts(counts: DataFrame, out_path: str, checkpoint_path: str, **trigger) -> StreamingQuery:
    """Append closed windows' counts to ``out_path``, one folder per micro-batch."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_folder(out_path, batch_id))

    return start(counts, write, checkpoint_path, **trigger)


def start_access_ingest(lines: DataFrame, requests_path: str, malformed_path: str, checkpoint_path: str,
                        **trigger) -> StreamingQuery:
    """Write parsed requests as a typed table and malformed lines (with ``line_no``) apart."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = number_lines(batch, batch_id).persist()
        parsed = parse_access_lines(batch).persist()
        (parsed.where(F.col("status") == OK).drop("status")
         .write.mode("overwrite").parquet(batch_folder(requests_path, batch_id)))
        (batch.join(parsed.where(F.col("status") == MALFORMED).select("line_no"), "line_no", "left_semi")
         .write.mode("overwrite").parquet(batch_folder(malformed_path, batch_id)))
        parsed.unpersist()
        batch.unpersist()

    return start(lines, write, checkpoint_path, **trigger)
