"""Streaming order outcomes with event-time deadlines.

Each order's state holds its first create, its first pay and the rows emitted so far.
A ``timeout`` is emitted when the watermark passes the create's deadline with no pay;
a pay that arrives later corrects it to ``paid_late`` while the order is retained, and
reads as ``create_not_found`` after that. A pay with no create is reported when the
watermark passes its own deadline. Every emitted row carries ``seq_no``, so upserting the
last row per order keeps the current status in a table.

An outcome is emitted once the watermark has passed the rows it rests on, so an earlier
create or pay that arrives later, within the allowed disorder, is still taken into account.
A settled order is kept until a day after its deadline: repeated pays change nothing.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from eventide.streaming.runner import batch_folder, start
from eventide.workers import ship_by_value

OUTCOME_SCHEMA = "order_id long, seq_no int, create_ts timestamp, pay_ts timestamp, status string"
OUTCOME_COLUMNS = ["order_id", "seq_no", "create_ts", "pay_ts", "status"]
STATE_SCHEMA = "doc string"
# Spark drops rows at the watermark too; with this delay only rows behind the largest time are.
ASCENDING = "1 millisecond"


def _outcomes_for_order(deadline_s: int, retention_s: int):
    def step(key, batches, state):
        doc = json.loads(state.get[0]) if state.exists else {"c": None, "p": None, "n": 0, "timed_out": False,
                                                              "final": False}
        out = []

        def emit(create, pay, status):
            doc["n"] += 1
            out.append((key[0], doc["n"], create, pay, status))

        if not state.hasTimedOut:
            for batch in batches:
                for kind, at, seq in zip(batch["event_type"].tolist(), batch["epoch_s"].tolist(),
                                         batch["seq"].tolist()):
                    slot = "c" if kind == "create" else "p"
                    if doc[slot] is None or [at, seq] < doc[slot]:
                        doc[slot] = [at, seq]
        c = doc["c"][0] if doc["c"] else None
        p = doc["p"][0] if doc["p"] else None
        watermark_s = state.getCurrentWatermarkMs() / 1000.0
        anchor = c if c is not None else p
        expires = anchor + deadline_s + retention_s
        due = expires
        if not doc["final"]:
            # A row up to the watermark can no longer arrive, so what it settles is final.
            if c is None:
                due = p + deadline_s
                if watermark_s >= due:
                    emit(None, p, "create_not_found")
                    doc["final"] = True
            elif p is not None and p < c + deadline_s:
                due = max(c, p)
                if watermark_s >= due:
                    emit(c, p, "paid")
                    doc["final"] = True
            else:
                due = c + deadline_s
                if watermark_s >= due and not doc["timed_out"]:
                    emit(c, None, "timeout")
                    doc["timed_out"] = True
                if doc["timed_out"]:
                    due = expires if p is None else p
                    if p is not None and watermark_s >= p:
                        in_reach = p < c + retention_s
                        emit(c if in_reach else None, p, "paid_late" if in_reach else "create_not_found")
                        doc["final"] = True
        if watermark_s >= expires:
            state.remove()
        else:
            state.update((json.dumps(doc),))
            state.setTimeoutTimestamp(max(int((expires if doc["final"] else due) * 1000),
                                          state.getCurrentWatermarkMs() + 1))
        frame = pd.DataFrame(out, columns=OUTCOME_COLUMNS)
        frame["create_ts"] = pd.to_datetime(frame["create_ts"], unit="s", utc=True)
        frame["pay_ts"] = pd.to_datetime(frame["pay_ts"], unit="s", utc=True)
        frame["seq_no"] = frame["seq_no"].astype("int32")
        yield frame

    return step


def order_outcomes_stream(orders: DataFrame, deadline_s: int = 900, retention_s: int = 86_400,
                          disorder: str = "15 minutes") -> DataFrame:
    """Streaming outcome rows per order (``order_id, seq_no, create_ts, pay_ts, status``)."""
    ship_by_value(__name__)
    rows = (orders.where(F.col("event_type").isin("create", "pay"))
            .select("order_id", "event_type", "epoch_s", "seq")
            .withColumn("ts", F.timestamp_seconds("epoch_s")).withWatermark("ts", disorder))
    return rows.groupBy("order_id").applyInPandasWithState(
        _outcomes_for_order(deadline_s, retention_s), OUTCOME_SCHEMA, STATE_SCHEMA, "append",
        GroupStateTimeout.EventTimeTimeout)


def start_order_status_table(orders: DataFrame, table_path: str, checkpoint_path: str, **options) -> StreamingQuery:
    """Upsert each order's emitted rows into ``table_path``; read it with ``read_order_status_table``."""
    trigger = {k: options.pop(k) for k in ("available_now", "processing_time") if k in options}

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_folder(table_path, batch_id))

    return start(order_outcomes_stream(orders, **options), write, checkpoint_path, **trigger)


def read_order_status_table(spark, table_path: str) -> DataFrame:
    """Current status per order: its emitted row with the highest ``seq_no``."""
    rows = spark.read.parquet(table_path)
    latest = F.max_by(F.struct("seq_no", "create_ts", "pay_ts", "status"), F.col("seq_no")).alias("r")
    return rows.groupBy("order_id").agg(latest).select("order_id", "r.*")


MATCH_SCHEMA = "order_id long, create_ts timestamp, pay_ts timestamp, status string"
MATCH_COLUMNS = ["order_id", "create_ts", "pay_ts", "status"]


def _matches_for_order(deadline_s: int):
    """Per order: buffer rows until the watermark passes them, then walk them in (time,
    arrival) order. Each create waits for the first later pay; it is ``paid`` when that
    pay comes within the deadline and ``timeout`` otherwise, which is known as soon as a
    pay arrives or the watermark passes the deadline."""
    def step(key, batches, state):
        doc = json.loads(state.get[0]) if state.exists else {"buffer": [], "open": []}
        if not state.hasTimedOut:
            for batch in batches:
                doc["buffer"].extend([e, s, k] for e, s, k in zip(batch["epoch_s"].tolist(), batch["seq"].tolist(),
                                                                   batch["event_type"].tolist()))
        watermark_s = state.getCurrentWatermarkMs() / 1000.0
        doc["buffer"].sort(key=lambda r: (r[0], r[1]))
        ready = [r for r in doc["buffer"] if r[0] < watermark_s]
        doc["buffer"] = [r for r in doc["buffer"] if r[0] >= watermark_s]
        out = []
        for at, _, kind in ready:
            if kind == "create":
                doc["open"].append(at)
            else:
                for created in doc["open"]:
                    paid = at - created < deadline_s
                    out.append((key[0], created, at if paid else None, "paid" if paid else "timeout"))
                doc["open"] = []
        # A create whose deadline has passed under the watermark can only time out.
        still = []
        for created in doc["open"]:
            if watermark_s >= created + deadline_s and not any(r[2] == "pay" and r[0] - created < deadline_s
                                                                for r in doc["buffer"]):
                out.append((key[0], created, None, "timeout"))
            else:
                still.append(created)
        doc["open"] = still
        pending = [r[0] for r in doc["buffer"]] + [c + deadline_s for c in doc["open"]]
        if pending:
            state.update((json.dumps(doc),))
            state.setTimeoutTimestamp(max(int(min(pending) * 1000) + 1, state.getCurrentWatermarkMs() + 1))
        else:
            state.remove()
        frame = pd.DataFrame(out, columns=MATCH_COLUMNS)
        frame["create_ts"] = pd.to_datetime(frame["create_ts"], unit="s", utc=True)
        frame["pay_ts"] = pd.to_datetime(frame["pay_ts"], unit="s", utc=True)
        yield frame

    return step


def order_timeouts_stream(orders: DataFrame, deadline_s: int = 900, disorder: str = ASCENDING) -> DataFrame:
    """Streaming ``order_id, create_ts, pay_ts, status`` per create, under an ascending
    watermark by default (rows behind the largest event time seen are dropped)."""
    ship_by_value(__name__)
    rows = (orders.where(F.col("event_type").isin("create", "pay"))
            .select("order_id", "event_type", "epoch_s", "seq")
            .withColumn("ts", F.timestamp_seconds("epoch_s")).withWatermark("ts", disorder))
    return rows.groupBy("order_id").applyInPandasWithState(
        _matches_for_order(deadline_s), MATCH_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout)


def start_order_timeouts(orders: DataFrame, paid_path: str, timeout_path: str, checkpoint_path: str,
                         deadline_s: int = 900, disorder: str = ASCENDING, **trigger) -> StreamingQuery:
    """Write paid and timed-out creates to separate outputs, one folder per micro-batch each."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        batch.where(F.col("status") == "paid").write.mode("overwrite").parquet(batch_folder(paid_path, batch_id))
        batch.where(F.col("status") == "timeout").write.mode("overwrite").parquet(batch_folder(timeout_path, batch_id))
        batch.unpersist()

    return start(order_timeouts_stream(orders, deadline_s, disorder), write, checkpoint_path, **trigger)
