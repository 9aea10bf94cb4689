"""Order payment deadlines.

Order events are ``order_id, event_type, tx_id, epoch_s, seq``; only ``create`` and
``pay`` take part. Orders are ordered by event time, then arrival.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import floor_to, ts_from_seconds
from eventide.operators.arrival import DEFAULT_ROWS_PER_RANGE, prior_max
from eventide.operators.neighbours import next_match
from eventide.sources.tables import order_events

CREATE, PAY = "create", "pay"
DEADLINE_S = 15 * 60                # payment deadline
WRITTEN_DEADLINE_S = 75 * 60        # the deadline the original job applied
STREAM_RETENTION_S = 24 * 3600      # a streamed timeout is corrected within this time
BLOCK_S = 86_400                    # event-time block of the per-order search
PAID, PAID_LATE, TIMEOUT, CREATE_NOT_FOUND = "paid", "paid_late", "timeout", "create_not_found"
RESULT_COLUMNS = ["order_id", "create_ts", "pay_ts", "status"]


def lifecycle_events(orders: DataFrame) -> DataFrame:
    """Rows that take part: creates and pays."""
    return orders.where(F.col("event_type").isin(CREATE, PAY))


def order_timeouts(orders: DataFrame, deadline_s: int = DEADLINE_S, block_s: int = BLOCK_S) -> DataFrame:
    """For every create, the first later pay of the order and whether it came within the
    deadline (``paid``) or not (``timeout``, no pay time). Pays with no earlier create
    give no row; several creates may share one pay."""
    rows = lifecycle_events(orders).select("order_id", "event_type", "epoch_s", "seq")
    matched = next_match(rows, ["order_id"], ["epoch_s", "seq"], floor_to("epoch_s", block_s),
                         F.col("event_type") == PAY, [], "_pay")
    creates = matched.where(F.col("event_type") == CREATE)
    in_time = F.col("_pay").isNotNull() & (F.col("_pay.epoch_s") - F.col("epoch_s") < deadline_s)
    return creates.select("order_id", ts_from_seconds("epoch_s").alias("create_ts"),
                          F.when(in_time, ts_from_seconds(F.col("_pay.epoch_s"))).alias("pay_ts"),
                          F.when(in_time, F.lit(PAID)).otherwise(F.lit(TIMEOUT)).alias("status"))


def _first_of(kind: str) -> Column:
    return F.min(F.when(F.col("event_type") == kind, F.struct("epoch_s", "seq")))


def order_outcomes(orders: DataFrame, deadline_s: int) -> DataFrame:
    """Per order, its first create and first pay (epoch seconds) and the outcome."""
    firsts = (lifecycle_events(orders).groupBy("order_id")
              .agg(_first_of(CREATE).alias("_c"), _first_of(PAY).alias("_p")))
    c, p = F.col("_c.epoch_s"), F.col("_p.epoch_s")
    status = (F.when(F.col("_c").isNull(), F.lit(CREATE_NOT_FOUND))
              .when(F.col("_p").isNull(), F.lit(TIMEOUT))
              .when(p < c + deadline_s, F.lit(PAID))
              .otherwise(F.lit(PAID_LATE)))
    return firsts.select("order_id", c.alias("c_s"), p.alias("p_s"), status.alias("status"))


def order_status(orders: DataFrame, deadline_s: int = DEADLINE_S) -> DataFrame:
    """One outcome per order: ``paid``, ``paid_late``, ``timeout`` or ``create_not_found``.

    Firsts are struct minima per order, aggregated map-side, so no order is ever sorted.
    """
    out = order_outcomes(orders, deadline_s)
    return out.select("order_id", ts_from_seconds("c_s").alias("create_ts"),
                      ts_from_seconds("p_s").alias("pay_ts"), "status")


def order_status_as_written(orders: DataFrame) -> DataFrame:
    """The outcome job with the 75-minute deadline its original code applied."""
    return order_status(orders, WRITTEN_DEADLINE_S)


def _kept_by_stream(orders: DataFrame, behind_s: int, inclusive: bool, rows_per_range: int) -> DataFrame:
    """Rows a stream keeps: those not ``behind_s`` (or more) behind the largest earlier event time."""
    marked = prior_max(orders, ["seq"], F.col("epoch_s"), "_wm", rows_per_range)
    limit = F.col("_wm") - behind_s
    late = (F.col("epoch_s") <= limit) if inclusive else (F.col("epoch_s") < limit)
    return marked.where(F.col("_wm").isNull() | ~late).drop("_wm")


def order_status_stream(orders: DataFrame, deadline_s: int = DEADLINE_S,
                        retention_s: int = STREAM_RETENTION_S,
                        rows_per_range: int = DEFAULT_ROWS_PER_RANGE) -> DataFrame:
    """The rows a streaming outcome job emits per order, numbered from 1 in ``seq_no``.

    Rows more than the deadline behind the watermark are dropped. A late payment first
    shows as ``timeout`` at the deadline; within the retention it is corrected to
    ``paid_late``, after it the order's state is gone and the payment reads as
    ``create_not_found``. The last row of an order is its current status.
    """
    kept = _kept_by_stream(orders, deadline_s, True, rows_per_range)
    out = order_outcomes(kept, deadline_s)
    c_ts, p_ts = ts_from_seconds("c_s"), ts_from_seconds("p_s")
    none = F.lit(None).cast("timestamp")

    def row(seq_no: int, create: Column, pay: Column, status: Column) -> Column:
        return F.struct(F.lit(seq_no).alias("seq_no"), create.alias("create_ts"), pay.alias("pay_ts"),
                        status.alias("status"))

    late = F.col("status") == PAID_LATE
    within = F.col("p_s") < F.col("c_s") + retention_s
    rows = (F.when(~late, F.array(row(1, c_ts, p_ts, F.col("status"))))
            .when(within, F.array(row(1, c_ts, none, F.lit(TIMEOUT)), row(2, c_ts, p_ts, F.lit(PAID_LATE))))
            .otherwise(F.array(row(1, c_ts, none, F.lit(TIMEOUT)), row(2, none, p_ts, F.lit(CREATE_NOT_FOUND)))))
    return (out.select("order_id", F.explode(rows).alias("r"))
            .select("order_id", "r.seq_no", "r.create_ts", "r.pay_ts", "r.status"))


def order_timeouts_stream(orders: DataFrame, deadline_s: int = DEADLINE_S,
                          rows_per_range: int = DEFAULT_ROWS_PER_RANGE) -> DataFrame:
    """Create-to-pay matching as a stream with an ascending watermark runs it: rows older
    than the largest earlier event time are dropped before matching."""
    kept = _kept_by_stream(orders, 0, False, rows_per_range)
    return order_timeouts(kept, deadline_s)


def order_outcomes_hourly(orders: DataFrame, deadline_s: int = DEADLINE_S) -> DataFrame:
    """Orders per outcome per UTC hour of creation (of payment when there is no creation),
    with the median creation-to-payment delay. The exact median keeps one counter per
    distinct delay in seconds, merged map-side, not one entry per order."""
    out = order_outcomes(orders, deadline_s)
    hour = ts_from_seconds(floor_to(F.coalesce(F.col("c_s"), F.col("p_s")), 3600))
    delay = (F.col("p_s") - F.col("c_s")).cast("double")
    return (out.groupBy(hour.alias("hour_start"), "status")
            .agg(F.count(F.lit(1)).alias("orders"), F.percentile(delay, 0.5).alias("median_delay_s")))


def order_payment_delay_percentiles_daily(orders: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99)
                                          ) -> DataFrame:
    """Creation-to-payment delay per UTC day of creation, for orders with both a create
    and a pay: the number of such orders and the delay (seconds, first pay minus first
    create, interpolated) at each quantile. Delays are whole seconds, so the exact
    percentile keeps one counter per distinct delay, merged map-side, however many
    orders a day holds."""
    out = order_outcomes(orders, DEADLINE_S).where(F.col("c_s").isNotNull() & F.col("p_s").isNotNull())
    delay = (F.col("p_s") - F.col("c_s")).cast("double")
    day = F.to_date(ts_from_seconds("c_s"))
    agg = out.groupBy(day.alias("day")).agg(F.count(F.lit(1)).alias("paid_orders"),
                                           F.percentile(delay, list(quantiles)).alias("_q"))
    return agg.select("day", "paid_orders",
                      *[F.col("_q")[i].alias(f"p{_pct_name(q)}_delay_s") for i, q in enumerate(quantiles)])


def _pct_name(q: float) -> str:
    return f"{q * 100:g}".replace(".", "_")


def run_order_payment_delay_percentiles_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_payment_delay_percentiles_daily(order_events(spark, tables_dir))


def run_order_timeouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_timeouts(order_events(spark, tables_dir))


def run_order_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_status(order_events(spark, tables_dir))


def run_order_status_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_status_as_written(order_events(spark, tables_dir))


def run_order_status_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_status_stream(order_events(spark, tables_dir))


def run_order_timeouts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_timeouts_stream(order_events(spark, tables_dir))


def run_order_outcomes_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_outcomes_hourly(order_events(spark, tables_dir))
