"""Behaviour messages from a message topic.

A message value is ``user_id,item_id,category_id,behavior,epoch_s``. Producers are not
trusted: values may be empty, cut short, padded or carry a time in milliseconds, so each
message is validated field by field and routed to the typed table or to quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.text import csv_field

# A decimal integer with an optional sign and nothing else, not even white space.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# A message more than this many seconds ahead of its broker time is future-dated.
FUTURE_TOLERANCE_S = 3600

VALID, MALFORMED, FUTURE = "valid", "malformed", "future"
FEED_COLUMNS = ["kafka_partition", "kafka_offset", "broker_ts", "user_id", "item_id", "category_id",
                "behavior", "epoch_s", "status"]


def _integer(field: Column, sql_type: str) -> Column:
    """The field as an integer of ``sql_type`` when it is a plain decimal that fits, else null."""
    return F.when(field.rlike(INTEGER_PATTERN), field.try_cast(sql_type))


def parse_behavior_messages(messages: DataFrame, keep_value: bool = False) -> DataFrame:
    """Type and validate messages, one output row per input message.

    ``messages`` has ``kafka_partition, kafka_offset, broker_ts, value``. Well-formed
    values have exactly five comma-separated fields, integers in fields 1, 2, 3 and 5
    (field 3 an INT) and any text in field 4. Status is ``malformed`` otherwise,
    ``future`` when the event time is over an hour ahead of the broker time, else
    ``valid``; parsed columns are null for malformed messages. ``keep_value`` also
    returns the raw value, for quarantine outputs.
    """
    fields = F.split(F.col("value"), ",", -1)
    raw = ["value"] if keep_value else []
    staged = messages.select(
        "kafka_partition", "kafka_offset", "broker_ts", *raw,
        F.when(F.size(fields) == 5, fields).alias("_f"))
    parsed = staged.select(
        "kafka_partition", "kafka_offset", "broker_ts", *raw, "_f",
        _integer(F.get(F.col("_f"), 0), "bigint").alias("_user_id"),
        _integer(F.get(F.col("_f"), 1), "bigint").alias("_item_id"),
        _integer(F.get(F.col("_f"), 2), "int").alias("_category_id"),
        F.get(F.col("_f"), 3).alias("_behavior"),
        _integer(F.get(F.col("_f"), 4), "bigint").alias("_epoch_s"))
    well_formed = (F.col("_f").isNotNull() & F.col("_user_id").isNotNull() & F.col("_item_id").isNotNull()
                   & F.col("_category_id").isNotNull() & F.col("_epoch_s").isNotNull())
    checked = parsed.withColumn("_ok", F.coalesce(well_formed, F.lit(False)))
    status = (F.when(~F.col("_ok"), F.lit(MALFORMED))
              .when(F.col("_epoch_s") > F.unix_seconds("broker_ts") + FUTURE_TOLERANCE_S, F.lit(FUTURE))
              .otherwise(F.lit(VALID)))

    def keep(c: str) -> Column:
        return F.when(F.col("_ok"), F.col(f"_{c}")).alias(c)

    row = F.struct(keep("user_id"), keep("item_id"), keep("category_id"), keep("behavior"),
                   keep("epoch_s"), status.alias("status"))
    # Leaving through a one-element generator stops later filters from inlining the
    # parse into every predicate, so each message is split and validated once.
    return checked.select("kafka_partition", "kafka_offset", "broker_ts", *raw, F.inline(F.array(row)))


def render_behavior_messages(log: DataFrame) -> DataFrame:
    """Behaviour rows as message values: the five fields joined by commas, nulls empty."""
    value = F.concat_ws(",", *[csv_field(c) for c in
                               ["user_id", "item_id", "category_id", "behavior", "epoch_s"]])
    return log.select(value.alias("value"))


def read_topic(spark: SparkSession, bootstrap_servers: str, topic: str,
               starting_offsets: str = "earliest") -> DataFrame:
    """Stream a topic's messages as ``kafka_partition, kafka_offset, broker_ts, value``.

    Needs the Spark Kafka connector on the classpath.
    """
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", bootstrap_servers)
           .option("subscribe", topic)
           .option("startingOffsets", starting_offsets)
           .load())
    return raw.select(F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
                      F.col("timestamp").alias("broker_ts"), F.col("value").cast("string").alias("value"))


def publish_to_topic(values: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Write each ``value`` as one keyless message (a batch write from every partition)."""
    (values.select(F.col("value").cast("binary").alias("value"))
     .write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers)
     .option("topic", topic)
     .save())
