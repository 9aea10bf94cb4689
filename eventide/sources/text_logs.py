"""Logs delivered as comma-separated text, one record per line.

The records of ad clicks, logins, orders and payment receipts have the columns of their
tables except ``seq``, in the same order. Every comma divides two fields: there is no quoting
and no trimming, and an empty field is empty text.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.sources.feed import INTEGER_PATTERN
from eventide.sources.sinks import write_table
from eventide.sources.tables import SCHEMAS

TEXT_LOGS = ("ad_clicks", "login_events", "order_events", "payment_receipts")
OK, MALFORMED = "ok", "malformed"
# All fields of these logs, in the order of the common table.
COMMON_FIELDS = ["user_id", "ad_id", "province", "city", "ip", "order_id", "event_type", "tx_id", "pay_channel", "epoch_s"]


def parse_log_lines(lines: DataFrame, name: str) -> DataFrame:
    """``lines`` with the fields of the log ``name`` in place of ``line``, and ``broken``.

    ``broken`` is the line as it is when it has too few or too many fields, or one that is not
    the whole number it should be; its fields are null then. It is null for good records.
    Works on streams too.
    """
    if name not in TEXT_LOGS:
        raise ValueError(f"{name} is none of {', '.join(TEXT_LOGS)}")
    columns = [column.split() for column in SCHEMAS[name].removesuffix(", seq BIGINT").split(", ")]
    texts = F.split("line", ",", -1)
    kept = [c for c in lines.columns if c != "line"]
    split = lines.select(*kept, "line", F.when(F.size(texts) == len(columns), texts).alias("_texts"))
    fields, good = [], F.col("_texts").isNotNull()
    for place, (column, sql_type) in enumerate(columns):
        field = F.col("_texts")[place]
        if sql_type == "BIGINT":
            field = F.when(field.rlike(INTEGER_PATTERN), field.try_cast("bigint"))
            good = good & field.isNotNull()
        fields.append(field.alias(column))
    typed = split.select(*kept, "line", good.alias("_good"), *fields)
    return typed.select(*kept, *[F.when(F.col("_good"), F.col(column)).alias(column) for column, _ in columns],
                        F.when(~F.col("_good"), F.col("line")).alias("broken"))


def read_text_log(spark: SparkSession, path: str, name: str) -> DataFrame:
    """The text log ``name`` with its table's columns and ``broken``; route on the latter.

    ``seq`` is unique and rises along each file, so it is the arrival order when the log is
    one file.
    """
    lines = spark.read.text(path).select(F.col("value").alias("line"), F.monotonically_increasing_id().alias("seq"))
    parsed = parse_log_lines(lines, name)
    return parsed.select(*[c for c in parsed.columns if c not in ("seq", "broken")], "seq", "broken")


def ingest_event_logs(lines: Mapping[str, DataFrame]) -> DataFrame:
    """The lines of several logs (``seq, line`` by name) as one table with ``log`` and ``status``.

    Fields that a log lacks are null, as are all fields of malformed lines.
    """
    table = None
    for name, log in lines.items():
        parsed = parse_log_lines(log.select("seq", "line"), name)
        rows = parsed.select(F.lit(name).alias("log"), "seq",
                             F.when(F.col("broken").isNull(), OK).otherwise(MALFORMED).alias("status"),
                             *[F.col(c) if c in parsed.columns else F.lit(None).cast(_type_of(c)).alias(c) for c in COMMON_FIELDS])
        table = rows if table is None else table.unionByName(rows)
    return table


def _type_of(field: str) -> str:
    return "bigint" if field in ("user_id", "ad_id", "order_id", "epoch_s") else "string"


def write_event_logs(lines: Mapping[str, DataFrame], out: str, malformed: str) -> None:
    """Append each log's good records to its own typed table in the folder ``out``, and broken
    lines with their ``log`` and ``seq`` to the table ``malformed``."""
    for name, log in lines.items():
        parsed = parse_log_lines(log.select("seq", "line"), name)
        good = parsed.where(F.col("broken").isNull()).select(*[c.split()[0] for c in SCHEMAS[name].split(", ")])
        write_table(good, f"{out}/{name}.parquet", mode="append")
        broken = parsed.where(F.col("broken").isNotNull()).select(F.lit(name).alias("log"), "seq", F.col("broken").alias("line"))
        write_table(broken, malformed, mode="append")
