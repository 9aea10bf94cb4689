"""The behaviour log as a clean event table: each event once, however often it was delivered.

Rows that agree in user, item, behaviour and time record one event. The table grows by
deliveries: each is reduced to its own events and stored beside the earlier ones, and reading
joins what several deliveries say about an event. Earlier data is never rewritten, so adding a
delivery costs as much as the delivery is large. Rows without a time are no events; they are
stored apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.sources.tables import SCHEMAS, user_behavior

EVENT = ["user_id", "item_id", "behavior", "epoch_s"]
EVENTS, QUARANTINE = "events", "quarantine"


def _merge(rows: DataFrame, named: Column, copies: Column) -> DataFrame:
    """One row per event; ``named`` holds ``seq`` and ``category_id`` of a row with a category."""
    return rows.groupBy(*EVENT).agg(F.min(named).alias("named"), F.min("seq").alias("seq"), F.sum(copies).alias("copies"))


def _events_of(log: DataFrame) -> DataFrame:
    named = F.when(F.col("category_id").isNotNull(), F.struct("seq", "category_id"))
    return _merge(log.where(F.col("epoch_s").isNotNull()), named, F.lit(1))


def _as_table(events: DataFrame) -> DataFrame:
    return events.select("user_id", "item_id", F.col("named.category_id").alias("category_id"), "behavior", "epoch_s",
                         "seq", "copies")


def behavior_log_deduplicated(log: DataFrame) -> DataFrame:
    """Each event with its earliest arrival, the first category named for it, and its number of rows."""
    return _as_table(_events_of(log))


def add_delivery(log: DataFrame, table: str, delivery: str) -> None:
    """Store the events and the rows without a time of one delivery in the folder ``table``.

    A delivery's name can be used once, so that none is counted twice; a second use fails.
    """
    _events_of(log).write.mode("error").parquet(f"{table}/{EVENTS}/delivery={delivery}")
    log.where(F.col("epoch_s").isNull()).write.mode("error").parquet(f"{table}/{QUARANTINE}/delivery={delivery}")


def read_events(spark: SparkSession, table: str) -> DataFrame:
    """The events of all deliveries, as if they had come in one."""
    return _as_table(_merge(spark.read.parquet(f"{table}/{EVENTS}"), F.col("named"), F.col("copies")))


def read_quarantine(spark: SparkSession, table: str) -> DataFrame:
    """Rows without a time, with the delivery that brought them."""
    return spark.read.schema(f"{SCHEMAS['user_behavior']}, delivery STRING").parquet(f"{table}/{QUARANTINE}")


def run_behavior_log_deduplicated(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behavior_log_deduplicated(user_behavior(spark, tables_dir))
