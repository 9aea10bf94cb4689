"""Spark session and shared storage helpers."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
ROWS_PER_TASK = 1 << 18     # rows that a task can sort or expand within some 100 MB
STREAMED_TASKS = 200        # dealt to more tasks than this, rows are first sorted in memory


def get_session(app_name: str = "eventide", master: str | None = None,
                shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session configured for event-time analytics.

    Times are computed in UTC, adaptive query execution re-plans joins and skewed
    partitions at run time, and Arrow carries the few batches that reach Python.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir``, which a cluster points at shared storage.
    Only a local-mode session without the setting gets a fresh folder of its own; a
    cluster session without it is refused, since executors cannot share a local disk.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running stateful jobs")
    root = tempfile.mkdtemp(prefix="eventide-checkpoints-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and read it back from there.

    For an intermediate that several branches of a plan read: without it each branch
    recomputes the whole lineage, scan included. The written copy survives the loss
    of executors, unlike cached blocks, and cuts the lineage behind it.
    """
    spark = df.sparkSession
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return df.checkpoint(eager=True)


def spread(df: DataFrame, cols: Sequence[str], rows: int, streamed: bool = False) -> DataFrame:
    """Deal ``df``, made from ``rows`` rows, by ``cols`` to enough tasks to keep each one small.

    There are as many as ``spark.sql.shuffle.partitions`` says, or more if a task would get over
    ``ROWS_PER_TASK``. Spark merges small partitions by their compressed size. Where a task sorts
    its rows or makes many out of each, that fills its memory; partitions dealt here are never merged.

    ``streamed`` is for rows that come straight from files. A file split can hold many millions of
    them, and to deal these to over ``STREAMED_TASKS`` tasks Spark would sort them all in memory.
    """
    tasks = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-rows // ROWS_PER_TASK))
    if streamed:
        tasks = min(tasks, STREAMED_TASKS)
    return df.repartition(tasks, *cols)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the checkpoint root for one run of a job."""
    root = checkpoint_root(spark)
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a folder of tables."""
    return os.path.join(tables_dir, f"{name}.parquet")
