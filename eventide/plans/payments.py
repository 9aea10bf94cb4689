"""Payment reconciliation between order payments and provider receipts.

Pays are ``order_events`` rows of type ``pay`` with a non-empty transaction id; receipts
are ``payment_receipts`` rows. The one-to-one reconciliation takes the first row per
transaction and side, which is an ordinary aggregate combined map-side, so both sides
reach the full outer join with one row per transaction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import ts_from_seconds
from eventide.operators.joins import first_per_key, interval_join
from eventide.sources.tables import order_events, payment_receipts

PAY = "pay"
MATCHED, UNMATCHED_PAY, UNMATCHED_RECEIPT = "matched", "unmatched_pay", "unmatched_receipt"
RECEIPT_AFTER_S = 5      # a pay waits this long for its receipt
RECEIPT_BEFORE_S = 3     # a receipt waits this long for its pay
JOIN_BEFORE_S = 5        # pair window of the interval join: receipt from pay - 5 s ...
JOIN_AFTER_S = 3         # ... to pay + 3 s
CREATE = "create"
RECONCILE_COLUMNS = ["tx_id", "order_id", "pay_ts", "pay_channel", "receipt_ts", "status"]


def payments(orders: DataFrame) -> DataFrame:
    """Pay rows that carry a transaction id."""
    return orders.where((F.col("event_type") == PAY) & F.col("tx_id").isNotNull() & (F.col("tx_id") != ""))


def reconcile_payments(orders: DataFrame, receipts: DataFrame, before_s: int = RECEIPT_BEFORE_S,
                       after_s: int = RECEIPT_AFTER_S) -> DataFrame:
    """Match each transaction's first pay with its first receipt when the receipt falls from
    ``before_s`` before to ``after_s`` after the pay (bounds included). Unmatched sides are
    reported as ``unmatched_pay`` and ``unmatched_receipt``."""
    pays = first_per_key(payments(orders), "tx_id", ["epoch_s", "seq"], ["order_id"], "p_")
    recs = first_per_key(receipts, "tx_id", ["epoch_s", "seq"], ["pay_channel"], "r_")
    both = pays.join(recs, "tx_id", "full_outer")
    gap = F.col("r_epoch_s") - F.col("p_epoch_s")
    is_match = F.coalesce((gap >= -before_s) & (gap <= after_s), F.lit(False))
    pay_ts, rec_ts = ts_from_seconds("p_epoch_s"), ts_from_seconds("r_epoch_s")
    none_ts, none_str, none_long = F.lit(None).cast("timestamp"), F.lit(None).cast("string"), F.lit(None).cast("long")

    def row(order_id: Column, p: Column, channel: Column, r: Column, status: str) -> Column:
        return F.struct(order_id.alias("order_id"), p.alias("pay_ts"), channel.alias("pay_channel"),
                        r.alias("receipt_ts"), F.lit(status).alias("status"))

    matched = row(F.col("p_order_id"), pay_ts, F.col("r_pay_channel"), rec_ts, MATCHED)
    lone_pay = row(F.col("p_order_id"), pay_ts, none_str, none_ts, UNMATCHED_PAY)
    lone_rec = row(none_long, none_ts, F.col("r_pay_channel"), rec_ts, UNMATCHED_RECEIPT)
    rows = (F.when(is_match, F.array(matched))
            .otherwise(F.filter(F.array(F.when(F.col("p_epoch_s").isNotNull(), lone_pay),
                                        F.when(F.col("r_epoch_s").isNotNull(), lone_rec)),
                                lambda x: x.isNotNull())))
    return (both.select("tx_id", F.explode(rows).alias("r"))
            .select("tx_id", "r.order_id", "r.pay_ts", "r.pay_channel", "r.receipt_ts", "r.status"))


def unmatched_payments(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Payments with no receipt in time."""
    rec = reconcile_payments(orders, receipts)
    return rec.where(F.col("status") == UNMATCHED_PAY).select("tx_id", "order_id", "pay_ts")


def unmatched_receipts(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Receipts with no payment in time."""
    rec = reconcile_payments(orders, receipts)
    return rec.where(F.col("status") == UNMATCHED_RECEIPT).select("tx_id", "pay_channel", "receipt_ts")


def reconciliation_daily_summary(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Matched, unmatched-pay and unmatched-receipt counts per UTC day, with the match rate."""
    rec = reconcile_payments(orders, receipts)
    s = F.col("status")
    counts = (rec.groupBy(F.to_date(F.coalesce(F.col("pay_ts"), F.col("receipt_ts"))).alias("day"))
              .agg(F.count(F.when(s == MATCHED, 1)).alias("matched"),
                   F.count(F.when(s == UNMATCHED_PAY, 1)).alias("unmatched_pay"),
                   F.count(F.when(s == UNMATCHED_RECEIPT, 1)).alias("unmatched_receipt")))
    paid = F.col("matched") + F.col("unmatched_pay")
    return counts.withColumn("match_rate", F.when(paid > 0, F.col("matched").cast("double") / paid))


def matched_payments(orders: DataFrame, receipts: DataFrame, before_s: int = JOIN_BEFORE_S,
                     after_s: int = JOIN_AFTER_S) -> DataFrame:
    """Every pay-receipt pair of a transaction with the receipt from ``before_s`` before to
    ``after_s`` after the pay; many to many."""
    pays = payments(orders).select("tx_id", "order_id", F.col("epoch_s").alias("pay_s"))
    recs = receipts.select("tx_id", "pay_channel", F.col("epoch_s").alias("receipt_s"))
    pairs = interval_join(pays, recs, "tx_id", "pay_s", "receipt_s", -before_s, after_s)
    return pairs.select("tx_id", "order_id", ts_from_seconds("pay_s").alias("pay_ts"), "pay_channel",
                        ts_from_seconds("receipt_s").alias("receipt_ts"))


def order_settlement(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Whether each order's money arrived: its payments, how many have a receipt, and a verdict.

    An order without a pay row is ``unpaid``; a paid one is ``unsettled``, ``settled`` or
    ``double_charged`` when no, one or more of its payments have a receipt in time. A
    transaction that several orders name counts for the order that paid first.
    """
    is_pay = F.col("event_type") == PAY
    placed = (orders.where(F.col("event_type").isin(CREATE, PAY)).groupBy("order_id")
              .agg(F.bool_or(is_pay).alias("paid")))
    status = F.col("status")
    charged = (reconcile_payments(orders, receipts).where(status != UNMATCHED_RECEIPT).groupBy("order_id")
               .agg(F.count(F.lit(1)).alias("payments"), F.count_if(status == MATCHED).alias("settled")))
    settled = F.col("settled")
    verdict = (F.when(~F.col("paid"), "unpaid").when(settled == 0, "unsettled").when(settled == 1, "settled")
               .otherwise("double_charged"))
    return (placed.join(charged, "order_id", "left").fillna(0, ["payments", "settled"])
            .select("order_id", "payments", "settled", verdict.alias("settlement")))


def run_order_settlement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_settlement(order_events(spark, tables_dir), payment_receipts(spark, tables_dir))


def run_reconcile_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconcile_payments(order_events(spark, tables_dir), payment_receipts(spark, tables_dir))


def run_unmatched_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unmatched_payments(order_events(spark, tables_dir), payment_receipts(spark, tables_dir))


def run_unmatched_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unmatched_receipts(order_events(spark, tables_dir), payment_receipts(spark, tables_dir))


def run_reconciliation_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconciliation_daily_summary(order_events(spark, tables_dir), payment_receipts(spark, tables_dir))


def run_matched_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return matched_payments(order_events(spark, tables_dir), payment_receipts(spark, tables_dir))
