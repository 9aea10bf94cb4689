"""Streaming payment reconciliation and interval pairing.

Both inputs are streams with event-time watermarks. The one-to-one reconciliation keeps
the first pay and the first receipt of each transaction (deduplication within the
watermark), then full-outer-joins them on the id with the receipt from ``before_s``
before to ``after_s`` after the pay: a pay waits ``after_s`` of event time for its
receipt and a receipt ``before_s`` for its pay. Once the watermark passes, the join
emits the unmatched side with nulls, so matched, unmatched-pay and unmatched-receipt
rows each leave exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.streaming.runner import batch_folder, start


def _pays(orders: DataFrame, disorder: str) -> DataFrame:
    pays = orders.where((F.col("event_type") == "pay") & F.col("tx_id").isNotNull() & (F.col("tx_id") != ""))
    return (pays.select("tx_id", "order_id", F.timestamp_seconds("epoch_s").alias("pay_ts"))
            .withWatermark("pay_ts", disorder))


def _receipts(receipts: DataFrame, disorder: str) -> DataFrame:
    return (receipts.select(F.col("tx_id").alias("r_tx_id"), "pay_channel",
                            F.timestamp_seconds("epoch_s").alias("receipt_ts"))
            .withWatermark("receipt_ts", disorder))


def reconcile_stream(orders: DataFrame, receipts: DataFrame, before_s: int = 3, after_s: int = 5,
                     disorder: str = "10 minutes") -> DataFrame:
    """Streaming ``tx_id, order_id, pay_ts, pay_channel, receipt_ts, status``."""
    pays = _pays(orders, disorder).dropDuplicatesWithinWatermark(["tx_id"])
    recs = _receipts(receipts, disorder).dropDuplicatesWithinWatermark(["r_tx_id"])
    cond = ((F.col("tx_id") == F.col("r_tx_id"))
            & (F.col("receipt_ts") >= F.col("pay_ts") - F.expr(f"INTERVAL {before_s} SECONDS"))
            & (F.col("receipt_ts") <= F.col("pay_ts") + F.expr(f"INTERVAL {after_s} SECONDS")))
    joined = pays.join(recs, cond, "full_outer")
    status = (F.when(F.col("tx_id").isNotNull() & F.col("r_tx_id").isNotNull(), F.lit("matched"))
              .when(F.col("tx_id").isNotNull(), F.lit("unmatched_pay"))
              .otherwise(F.lit("unmatched_receipt")))
    return joined.select(F.coalesce("tx_id", "r_tx_id").alias("tx_id"), "order_id", "pay_ts", "pay_channel",
                         "receipt_ts", status.alias("status"))


def matched_payments_stream(orders: DataFrame, receipts: DataFrame, before_s: int = 5, after_s: int = 3,
                            disorder: str = "10 minutes") -> DataFrame:
    """Streaming many-to-many pairs with the receipt from ``before_s`` before to ``after_s`` after the pay."""
    cond = ((F.col("tx_id") == F.col("r_tx_id"))
            & (F.col("receipt_ts") >= F.col("pay_ts") - F.expr(f"INTERVAL {before_s} SECONDS"))
            & (F.col("receipt_ts") <= F.col("pay_ts") + F.expr(f"INTERVAL {after_s} SECONDS")))
    joined = _pays(orders, disorder).join(_receipts(receipts, disorder), cond, "inner")
    return joined.select("tx_id", "order_id", "pay_ts", "pay_channel", "receipt_ts")


def start_reconciliation(orders: DataFrame, receipts: DataFrame, out_path: str, checkpoint_path: str,
                         **trigger) -> StreamingQuery:
    """Write matched, unmatched-pay and unmatched-receipt rows to their own folders."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").partitionBy("status").parquet(batch_folder(out_path, batch_id))

    return start(reconcile_stream(orders, receipts), write, checkpoint_path, **trigger)


def start_matched_payments(orders: DataFrame, receipts: DataFrame, out_path: str, checkpoint_path: str,
                           **trigger) -> StreamingQuery:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_folder(out_path, batch_id))

    return start(matched_payments_stream(orders, receipts), write, checkpoint_path, **trigger)
