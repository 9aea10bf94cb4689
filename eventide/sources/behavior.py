"""Behaviour log ingestion from comma-separated text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.sources.tables import BEHAVIOR_RECORD_SCHEMA


def read_behavior_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read behaviour records ``user_id,item_id,category_id,behavior,epoch_s`` from text files."""
    return spark.read.schema(BEHAVIOR_RECORD_SCHEMA).option("mode", "PERMISSIVE").csv(path)


def read_behavior_csv_stream(spark: SparkSession, path: str) -> DataFrame:
    """The same records from files that keep arriving in ``path``."""
    return spark.readStream.schema(BEHAVIOR_RECORD_SCHEMA).csv(path)
