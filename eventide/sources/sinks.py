"""Writers for results: tables, partitioned tables and per-batch idempotent outputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: Sequence[str] | None = None, fmt: str = "parquet") -> None:
    """Write a result as a table, optionally split into one folder per value of columns."""
    writer = df.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_split(df: DataFrame, path: str, status_col: str = "status", mode: str = "overwrite") -> None:
    """Write rows of each status to their own output folder (``status=<value>``)."""
    write_table(df, path, mode=mode, partition_by=[status_col])


def batch_upsert(table_path: str):
    """A ``foreachBatch`` function that upserts each micro-batch's updated rows.

    Every batch writes its rows to ``batch_id=<id>`` under the table, replacing that
    folder, so a batch replayed after a restart rewrites the same rows instead of adding
    them again. Readers take the newest row per key with ``read_latest``.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_path}/batch_id={batch_id}")

    return write


def read_latest(spark, table_path: str, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The current rows of a batch-upserted table: the newest value per key."""
    from pyspark.sql import functions as F

    table = spark.read.parquet(table_path)
    latest = F.max_by(F.struct(*[F.col(v) for v in values]), F.col("batch_id")).alias("_latest")
    return table.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_latest.{v}").alias(v) for v in values])
