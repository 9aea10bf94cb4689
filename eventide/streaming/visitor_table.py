"""A table of bitmap visitor counts per UTC hour, kept current by a stream.

Views arrive as a stream; each (hour, bitmap offset) is kept once in the stream's
deduplication state and the per-hour count is updated in ``update`` mode. Every
micro-batch upserts the hours it changed into the table, so the table always holds one
current count per hour, late rows included. State belongs to the query's checkpoint,
so a restart continues without counting a visitor twice and a fresh run gives the
same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.functions.bitmap import DEFAULT_BITS, bitmap_offset
from eventide.functions.time import floor_to, ts_from_seconds
from eventide.plans.behavior import HOUR, views
from eventide.session import scratch_path
from eventide.sources.sinks import batch_upsert, read_latest
from eventide.sources.tables import read_table_stream

BATCH_BYTES = 512 << 20     # size of the files read by a micro-batch


def visitor_count_updates_stream(behavior_stream: DataFrame, bits: int = DEFAULT_BITS,
                                 state_retention: str | None = None) -> DataFrame:
    """Streaming ``window_end, uv``: the changed hours of each micro-batch.

    Without ``state_retention`` every hour stays open, so any late row still counts; a
    retention such as ``"2 hours"`` bounds the state and drops rows later than it.
    """
    rows = (views(behavior_stream)
            .select(ts_from_seconds(floor_to("epoch_s", HOUR) + HOUR).alias("window_end"),
                    bitmap_offset("user_id", bits).alias("_off")))
    if state_retention:
        rows = rows.withWatermark("window_end", state_retention)
    return rows.dropDuplicates(["window_end", "_off"]).groupBy("window_end").agg(F.count(F.lit(1)).alias("uv"))


def start_visitor_count_table(behavior_stream: DataFrame, table_path: str, checkpoint_path: str,
                              bits: int = DEFAULT_BITS, state_retention: str | None = None,
                              available_now: bool = False, processing_time: str | None = None) -> StreamingQuery:
    """Start the stream that upserts hourly counts into ``table_path``."""
    writer = (visitor_count_updates_stream(behavior_stream, bits, state_retention)
              .writeStream.outputMode("update")
              .foreachBatch(batch_upsert(table_path))
              .option("checkpointLocation", checkpoint_path))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_visitor_count_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The table's current rows: one ``window_end, uv`` per hour."""
    return read_latest(spark, table_path, ["window_end"], ["uv"])


def visitor_count_table(spark: SparkSession, tables_dir: str, bits: int = DEFAULT_BITS,
                        bytes_per_batch: int = BATCH_BYTES) -> DataFrame:
    """Stream the behaviour log's files into a fresh table, then read the table.

    Each micro-batch opens the state of every partition, so it takes as many files as make
    up ``bytes_per_batch``, however small they are.
    """
    base = scratch_path(spark, "visitor-count-table")
    stream = read_table_stream(spark, tables_dir, "user_behavior", max_bytes_per_trigger=bytes_per_batch)
    query = start_visitor_count_table(stream, f"{base}/table", f"{base}/checkpoint", bits, available_now=True)
    query.awaitTermination()
    return read_visitor_count_table(spark, f"{base}/table")


def run_visitor_count_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visitor_count_table(spark, tables_dir)
