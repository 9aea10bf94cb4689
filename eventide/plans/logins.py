"""Login risk: repeated failures per account.

Logins are ``user_id, ip, event_type, epoch_s, seq``. A warning pairs two failures of
one account that are adjacent in its order with nothing between; any other event,
a null type included, breaks the chain. Neighbours come from ``previous_rows``, which
partitions by (account, block) so an account under attack all week is still spread
over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import floor_to, ts_from_seconds, utc_day_from_seconds
from eventide.operators.arrival import DEFAULT_ROWS_PER_RANGE, order_ranges, prior_max
from eventide.operators.neighbours import previous_rows
from eventide.operators.ranking import top_n
from eventide.sources.tables import login_events

FAIL, SUCCESS = "fail", "success"
ARRIVAL_GAP_S = 2        # failures at most this far apart warn, in arrival order
EVENT_GAP_S = 2          # failures less than this far apart warn, in event-time order
STREAM_DISORDER_S = 6    # rows this far behind the stream's watermark are dropped
BLOCK_S = 3600           # event-time block of the per-account neighbour search
WARNING_COLUMNS = ["user_id", "first_fail_ts", "last_fail_ts", "first_seq", "last_seq"]
NEIGHBOUR_COLS = ["event_type", "epoch_s", "seq"]


def _is_fail(c: str | Column) -> Column:
    return F.coalesce((F.col(c) if isinstance(c, str) else c) == FAIL, F.lit(False))


def _warnings(pairs: DataFrame, first: str = "prev1") -> DataFrame:
    return pairs.select("user_id",
                        ts_from_seconds(F.col(f"{first}_epoch_s")).alias("first_fail_ts"),
                        ts_from_seconds("epoch_s").alias("last_fail_ts"),
                        F.col(f"{first}_seq").alias("first_seq"), F.col("seq").alias("last_seq"))


def login_failures_by_arrival(logins: DataFrame, max_gap_s: int = ARRIVAL_GAP_S,
                              rows_per_range: int = DEFAULT_ROWS_PER_RANGE) -> DataFrame:
    """A warning for each failure that arrives right after a failure of the same account
    with ``epoch_s`` at most ``max_gap_s`` later. The gap is signed, as arrival order and
    event time may disagree: an older failure arriving later always warns."""
    blocks = order_ranges(logins, "seq", rows_per_range)
    rows = previous_rows(logins, ["user_id"], [F.col("seq")], blocks, 1, NEIGHBOUR_COLS)
    hits = rows.where(_is_fail("event_type") & _is_fail("prev1_event_type")
                      & (F.col("epoch_s") - F.col("prev1_epoch_s") <= max_gap_s))
    return _warnings(hits)


def event_time_pairs(logins: DataFrame, block_s: int = BLOCK_S) -> DataFrame:
    """Each login with the account's previous login in event-time order (time, then arrival)."""
    return previous_rows(logins, ["user_id"], [F.col("epoch_s"), F.col("seq")],
                         floor_to("epoch_s", block_s), 1, NEIGHBOUR_COLS)


def login_failures(logins: DataFrame, max_gap_s: int = EVENT_GAP_S, block_s: int = BLOCK_S) -> DataFrame:
    """A warning for each pair of failures adjacent in the account's event-time order and
    less than ``max_gap_s`` apart."""
    rows = event_time_pairs(logins, block_s)
    hits = rows.where(_is_fail("event_type") & _is_fail("prev1_event_type")
                      & (F.col("epoch_s") - F.col("prev1_epoch_s") < max_gap_s))
    return _warnings(hits)


def login_failure_bursts(logins: DataFrame, n: int = 3, within_s: int = 10, block_s: int = BLOCK_S) -> DataFrame:
    """A warning for each run of ``n`` failures adjacent in event-time order whose first and
    last are less than ``within_s`` apart; runs overlap."""
    if n < 2:
        raise ValueError("a burst needs at least two failures")
    rows = previous_rows(logins, ["user_id"], [F.col("epoch_s"), F.col("seq")],
                         floor_to("epoch_s", block_s), n - 1, NEIGHBOUR_COLS)
    cond = _is_fail("event_type")
    for j in range(1, n):
        cond = cond & _is_fail(f"prev{j}_event_type")
    earliest = f"prev{n - 1}"
    hits = rows.where(cond & (F.col("epoch_s") - F.col(f"{earliest}_epoch_s") < within_s))
    return _warnings(hits, earliest).withColumn("fails", F.lit(n).cast("int"))


def login_takeovers(logins: DataFrame, n: int = 3, within_s: int = 60, block_s: int = BLOCK_S) -> DataFrame:
    """Successful logins right after ``n`` failures of the same account, the first of them less
    than ``within_s`` before: a guessed password. Any other event in between breaks the run."""
    rows = previous_rows(logins, ["user_id"], [F.col("epoch_s"), F.col("seq")],
                         floor_to("epoch_s", block_s), n, ["event_type", "epoch_s"])
    guessed = F.col("event_type") == SUCCESS
    for j in range(1, n + 1):
        guessed = guessed & _is_fail(f"prev{j}_event_type")
    first = F.col(f"prev{n}_epoch_s")
    return (rows.where(guessed & (F.col("epoch_s") - first < within_s))
            .select("user_id", "seq", ts_from_seconds("epoch_s").alias("ts"), "ip",
                    ts_from_seconds(first).alias("first_fail_ts")))


def with_stream_watermark(logins: DataFrame, rows_per_range: int = DEFAULT_ROWS_PER_RANGE) -> DataFrame:
    """Logins with ``wm``: the largest event time among rows that arrived earlier."""
    return prior_max(logins, ["seq"], F.col("epoch_s"), "wm", rows_per_range)


def _is_dropped(disorder_s: int) -> Column:
    return F.col("wm").isNotNull() & (F.col("epoch_s") <= F.col("wm") - disorder_s)


def dropped_login_events(logins: DataFrame, disorder_s: int = STREAM_DISORDER_S,
                         rows_per_range: int = DEFAULT_ROWS_PER_RANGE) -> DataFrame:
    """Rows the streaming warning drops as too late, with how far behind they were."""
    marked = with_stream_watermark(logins, rows_per_range)
    return (marked.where(_is_dropped(disorder_s))
            .select(*logins.columns, (F.col("wm") - F.col("epoch_s")).alias("lag_s")))


def login_failures_stream(logins: DataFrame, max_gap_s: int = EVENT_GAP_S,
                          disorder_s: int = STREAM_DISORDER_S, block_s: int = BLOCK_S,
                          rows_per_range: int = DEFAULT_ROWS_PER_RANGE) -> DataFrame:
    """The event-time warning as a stream computes it: rows later than the allowed disorder
    are dropped and take no part."""
    kept = with_stream_watermark(logins, rows_per_range).where(~_is_dropped(disorder_s)).drop("wm")
    return login_failures(kept, max_gap_s, block_s)


def failed_logins_by_ip_hourly(logins: DataFrame) -> DataFrame:
    """Failures and distinct targeted accounts per source address per UTC hour."""
    fails = logins.where(_is_fail("event_type") & F.col("ip").isNotNull())
    return (fails.groupBy(ts_from_seconds(floor_to("epoch_s", 3600)).alias("hour_start"), "ip")
            .agg(F.count(F.lit(1)).alias("fails"), F.countDistinct("user_id").alias("users")))


def top_failed_accounts_daily(logins: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` accounts with most failures per UTC day, with their distinct addresses."""
    counts = (logins.where(_is_fail("event_type"))
              .groupBy(utc_day_from_seconds("epoch_s").alias("day"), "user_id")
              .agg(F.count(F.lit(1)).alias("fails"), F.countDistinct("ip").alias("ips")))
    ranked = top_n(counts, ["day"], [F.col("fails").desc(), F.col("user_id").asc()], n)
    return ranked.select("day", "rank", "user_id", "fails", "ips")


def run_login_failures_by_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    return login_failures_by_arrival(login_events(spark, tables_dir))


def run_login_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return login_failures(login_events(spark, tables_dir))


def run_login_failure_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return login_failure_bursts(login_events(spark, tables_dir))


def run_login_takeovers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return login_takeovers(login_events(spark, tables_dir))


def run_login_failures_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return login_failures_stream(login_events(spark, tables_dir))


def run_dropped_login_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dropped_login_events(login_events(spark, tables_dir))


def run_failed_logins_by_ip_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return failed_logins_by_ip_hourly(login_events(spark, tables_dir))


def run_top_failed_accounts_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_failed_accounts_daily(login_events(spark, tables_dir))
