"""Streaming login-failure warnings, in event-time order and in arrival order.

In event-time order, rows reach a user's state unsorted, so each user buffers rows until the watermark
(largest event time minus the allowed disorder) has passed them; Spark drops rows
already behind it. Released rows are taken in (time, arrival) order and compared with
the user's previous released row, so each warning is emitted exactly once, after its
rows are behind the watermark. A user's state keeps only the buffer and the last row,
and expires once no future row could pair with that row.

In arrival order nothing is late: of a user only the last row is kept, if it is a failure, and
a warning is emitted as soon as its second failure arrives.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from eventide.functions.time import ts_from_seconds
from eventide.plans.logins import ARRIVAL_GAP_S
from eventide.sources.tables import login_events
from eventide.streaming.runner import batch_folder, replay, start
from eventide.workers import ship_by_value

FAIL = "fail"
USER_GROUPS = 1024      # groups of users that share a state
WARNING_SCHEMA = "user_id long, first_fail_ts timestamp, last_fail_ts timestamp, first_seq long, last_seq long"
STATE_SCHEMA = "buffer string, last string"
WARNING_COLUMNS = ["user_id", "first_fail_ts", "last_fail_ts", "first_seq", "last_seq"]


def _warnings_for_user(max_gap_s: int):
    def step(key, batches, state):
        if state.exists:
            buffer_json, last_json = state.get
            buffer, last = json.loads(buffer_json), json.loads(last_json)
        else:
            buffer, last = [], None
        if not state.hasTimedOut:
            for batch in batches:
                buffer.extend([e, s, t] for e, s, t in zip(batch["epoch_s"].tolist(), batch["seq"].tolist(),
                                                           batch["event_type"].tolist()))
        watermark_s = state.getCurrentWatermarkMs() / 1000.0
        buffer.sort(key=lambda r: (r[0], r[1]))
        ready = [r for r in buffer if r[0] < watermark_s]
        buffer = [r for r in buffer if r[0] >= watermark_s]
        out = []
        for row in ready:
            if last is not None and last[2] == FAIL and row[2] == FAIL and row[0] - last[0] < max_gap_s:
                out.append((key[0], last[0], row[0], last[1], row[1]))
            last = row
        if buffer:
            state.update((json.dumps(buffer), json.dumps(last)))
            state.setTimeoutTimestamp(int(buffer[0][0] * 1000) + 1)
        elif last is not None and watermark_s < last[0] + max_gap_s:
            state.update((json.dumps([]), json.dumps(last)))
            state.setTimeoutTimestamp(int((last[0] + max_gap_s) * 1000))
        else:
            state.remove()
        frame = pd.DataFrame(out, columns=WARNING_COLUMNS)
        frame["first_fail_ts"] = pd.to_datetime(frame["first_fail_ts"], unit="s", utc=True)
        frame["last_fail_ts"] = pd.to_datetime(frame["last_fail_ts"], unit="s", utc=True)
        yield frame

    return step


def login_warnings_stream(logins: DataFrame, max_gap_s: int = 2, disorder: str = "6 seconds") -> DataFrame:
    """Streaming warnings for adjacent failures of a user less than ``max_gap_s`` apart."""
    ship_by_value(__name__)
    rows = (logins.select("user_id", "event_type", "epoch_s", "seq")
            .withColumn("ts", F.timestamp_seconds("epoch_s")).withWatermark("ts", disorder))
    return rows.groupBy("user_id").applyInPandasWithState(
        _warnings_for_user(max_gap_s), WARNING_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout)


def start_login_warnings(logins: DataFrame, warnings_path: str, checkpoint_path: str, max_gap_s: int = 2,
                         disorder: str = "6 seconds", **trigger) -> StreamingQuery:
    """Append warnings to ``warnings_path``, one folder per micro-batch."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_folder(warnings_path, batch_id))

    return start(login_warnings_stream(logins, max_gap_s, disorder), write, checkpoint_path, **trigger)


def _failures_in_a_row(max_gap_s: int):
    """Per group of users: pairs of a user's failures that arrive one right after the other."""
    user = ["known", "user_id"]

    def step(key, batches, state):
        rows = pd.concat(list(batches)).assign(new=True)
        if state.exists:
            known, users, times, places = state.get
            last = pd.DataFrame({"known": known, "user_id": users, "epoch_s": times, "failed": True, "seq": places, "new": False})
            rows = pd.concat([last, rows]) if len(last) else rows
        rows = rows.sort_values([*user, "new", "seq"], kind="stable").reset_index(drop=True)
        before = rows.shift(1, fill_value=0)
        follows = (rows[user] == before[user]).all(axis=1) & (rows.index > 0)
        warned = follows & rows["failed"] & before["failed"].astype(bool) & (rows["epoch_s"] - before["epoch_s"] <= max_gap_s)
        # Only a failure can be the first of a pair, so no other last row is kept.
        waiting = rows[rows["failed"] & ~follows.shift(-1, fill_value=False)]
        state.update(tuple(waiting[c].tolist() for c in [*user, "epoch_s", "seq"]))
        yield pd.DataFrame({"known": rows["known"][warned], "user_id": rows["user_id"][warned],
                            "first_s": before["epoch_s"][warned], "last_s": rows["epoch_s"][warned],
                            "first_seq": before["seq"][warned], "last_seq": rows["seq"][warned]})

    return step


def login_warnings_by_arrival_stream(logins: DataFrame, max_gap_s: int = ARRIVAL_GAP_S) -> DataFrame:
    """Streaming warnings for failures of a user that arrive one right after the other, the
    second at most ``max_gap_s`` later; no row is dropped, however late.

    Users are dealt to ``USER_GROUPS`` groups with one state each, so the cost of a call to Python
    is shared by many users.
    """
    ship_by_value(__name__)
    failed = F.coalesce((F.col("event_type") == FAIL) & F.col("epoch_s").isNotNull(), F.lit(False))
    rows = logins.select(F.pmod(F.xxhash64("user_id"), F.lit(USER_GROUPS)).alias("users"), F.col("user_id").isNotNull().alias("known"),
                         F.coalesce("user_id", F.lit(0)).alias("user_id"), F.coalesce("epoch_s", F.lit(0)).alias("epoch_s"),
                         failed.alias("failed"), "seq")
    found = rows.groupBy("users").applyInPandasWithState(
        _failures_in_a_row(max_gap_s), "known boolean, user_id long, first_s long, last_s long, first_seq long, last_seq long",
        "known array<boolean>, user_id array<long>, epoch_s array<long>, seq array<long>", "append", GroupStateTimeout.NoTimeout)
    return found.select(F.when(F.col("known"), F.col("user_id")).alias("user_id"), ts_from_seconds("first_s").alias("first_fail_ts"),
                        ts_from_seconds("last_s").alias("last_fail_ts"), "first_seq", "last_seq")


def start_login_warnings_by_arrival(logins: DataFrame, warnings_path: str, checkpoint_path: str,
                                    max_gap_s: int = ARRIVAL_GAP_S, **trigger) -> StreamingQuery:
    """Append warnings to ``warnings_path``, one folder per micro-batch."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_folder(warnings_path, batch_id))

    return start(login_warnings_by_arrival_stream(logins, max_gap_s), write, checkpoint_path, **trigger)


def run_login_failures_by_arrival_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warnings in arrival order, from the login log replayed as a stream."""
    root = replay(login_events(spark, tables_dir), "seq", lambda rows, root: start_login_warnings_by_arrival(
        rows, f"{root}/warnings", f"{root}/checkpoint", available_now=True))
    return spark.read.parquet(f"{root}/warnings").drop("batch_id")
