"""Starting streaming queries with checkpoints and idempotent per-batch outputs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.session import scratch_path


def start(stream: DataFrame, write_batch: Callable[[DataFrame, int], None], checkpoint_path: str,
          output_mode: str = "append", available_now: bool = False,
          processing_time: str | None = None, name: str | None = None) -> StreamingQuery:
    """Start ``stream`` with ``write_batch`` as its ``foreachBatch`` sink.

    The checkpoint records offsets and state, so a restarted query resumes where it
    stopped; sinks write per batch id, so a replayed batch replaces its own output.
    """
    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint_path))
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def batch_folder(path: str, batch_id: int) -> str:
    return f"{path}/batch_id={batch_id}"


def previous_batch(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """What the batch before wrote to ``path``; batches are numbered without gaps from 0."""
    return spark.read.parquet(batch_folder(path, batch_id - 1)) if batch_id else None


def newest_batch(spark: SparkSession, path: str) -> DataFrame:
    """What the last batch wrote to ``path``, read among all batches."""
    rows = spark.read.parquet(path)
    return rows.where(F.col("batch_id") == rows.agg(F.max("batch_id")).first()[0]).drop("batch_id")


def replay(log: DataFrame, order_col: str, job: Callable[[DataFrame, str], StreamingQuery], parts: int = 2) -> str:
    """Feed a finished log to a streaming job in its order of arrival; return the job's folder.

    The log lands in ``parts`` of about equal size, one after the other. The job is started
    for each, reads what is new and ends, as a scheduled job would, so it also resumes from
    its checkpoint each time. ``job`` gets the stream and the folder for outputs and checkpoint.
    """
    spark = log.sparkSession
    root = scratch_path(spark, "replay")
    shares = [i / parts for i in range(1, parts)]
    cuts = log.agg(F.percentile_approx(order_col, shares)).first()[0] or []
    borders = [None, *sorted(set(cuts)), None]
    for low, high in zip(borders, borders[1:]):
        part = log if low is None else log.where(F.col(order_col) > low)
        part = part if high is None else part.where(F.col(order_col) <= high)
        part.write.mode("append").parquet(f"{root}/landing")
        job(spark.readStream.schema(log.schema).parquet(f"{root}/landing"), root).awaitTermination()
    return root
