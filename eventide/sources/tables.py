"""Fixed schemas of the activity logs and readers for their Parquet tables.

Every log is read with its declared schema rather than an inferred one, so a job
fails fast on a schema change and Parquet scans prune to the columns a plan uses.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from eventide.session import table_path

# Declared schemas of the logs, one per table, as Spark DDL.
SCHEMAS = {
    "user_behavior": "user_id BIGINT, item_id BIGINT, category_id INT, behavior STRING, "
                     "epoch_s BIGINT, seq BIGINT",
    "behavior_feed": "kafka_partition INT, kafka_offset BIGINT, broker_ts TIMESTAMP, value STRING",
    "access_log": "line_no BIGINT, line STRING",
    "marketing_events": "user_id STRING, behavior STRING, channel STRING, epoch_ms BIGINT, seq BIGINT",
    "ad_clicks": "user_id BIGINT, ad_id BIGINT, province STRING, city STRING, epoch_s BIGINT, seq BIGINT",
    "login_events": "user_id BIGINT, ip STRING, event_type STRING, epoch_s BIGINT, seq BIGINT",
    "order_events": "order_id BIGINT, event_type STRING, tx_id STRING, epoch_s BIGINT, seq BIGINT",
    "payment_receipts": "tx_id STRING, pay_channel STRING, epoch_s BIGINT, seq BIGINT",
}

# The comma-separated behaviour record, as carried in text files and topic messages.
BEHAVIOR_RECORD_SCHEMA = "user_id BIGINT, item_id BIGINT, category_id INT, behavior STRING, epoch_s BIGINT"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one log table from a folder of Parquet tables with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_table_stream(spark: SparkSession, tables_dir: str, name: str,
                      max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Read one log table as a stream of the files that land in its location.

    A table stored as a folder is watched as is; a table stored as one file is picked
    out of its folder by name.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    path = table_path(tables_dir, name)
    if os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def user_behavior(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "user_behavior")


def behavior_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "behavior_feed")


def access_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "access_log")


def marketing_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "marketing_events")


def ad_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ad_clicks")


def login_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "login_events")


def order_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_events")


def payment_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "payment_receipts")
