"""Streaming click cap with a blacklist side output.

Each (user, ad, UTC day) keeps a click counter in state. Clicks within the cap pass;
the click that crosses it raises one warning, and the counter stays in state until the
watermark passes the end of its day, so a warning is never raised twice, also after a
restart from the checkpoint. Within a micro-batch a group's clicks are counted in
arrival order.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from eventide.functions.time import ts_from_seconds, utc_day_from_seconds
from eventide.operators.cap import number_in_group
from eventide.plans.ads import BLACKLIST_MESSAGE, CAP_GROUP, DAILY_CAP
from eventide.streaming.runner import batch_folder, previous_batch, start
from eventide.workers import ship_by_value

CAP_OUT_SCHEMA = ("kind string, user_id long, ad_id long, day date, province string, city string, "
                  "epoch_s long, seq long")
CAP_OUT_COLUMNS = ["kind", "user_id", "ad_id", "day", "province", "city", "epoch_s", "seq"]


def _cap_group(cap: int):
    def step(key, batches, state):
        if state.hasTimedOut:
            state.remove()
            yield pd.DataFrame([], columns=CAP_OUT_COLUMNS)
            return
        seen = state.get[0] if state.exists else 0
        frames = [b for b in batches]
        rows = pd.concat(frames).sort_values("seq", kind="mergesort") if frames else pd.DataFrame()
        out = []
        for r in rows.itertuples(index=False):
            seen += 1
            if seen <= cap:
                out.append(("pass", r.user_id, r.ad_id, r.day, r.province, r.city, r.epoch_s, r.seq))
            elif seen == cap + 1:
                out.append(("warning", r.user_id, r.ad_id, r.day, r.province, r.city, r.epoch_s, r.seq))
        state.update((seen,))
        day_end_ms = (int(pd.Timestamp(key[2]).timestamp()) + 86_400) * 1000
        state.setTimeoutTimestamp(max(day_end_ms, state.getCurrentWatermarkMs() + 1))
        yield pd.DataFrame(out, columns=CAP_OUT_COLUMNS)

    return step


def capped_clicks_stream(clicks: DataFrame, cap: int = 100, disorder: str = "1 hour") -> DataFrame:
    """Streaming passing clicks (``kind = 'pass'``) and crossing clicks (``kind = 'warning'``)."""
    ship_by_value(__name__)
    rows = (clicks.withColumn("ts", F.timestamp_seconds("epoch_s")).withWatermark("ts", disorder)
            .withColumn("day", F.to_date("ts")))
    return rows.groupBy("user_id", "ad_id", "day").applyInPandasWithState(
        _cap_group(cap), CAP_OUT_SCHEMA, "seen long", "append", GroupStateTimeout.EventTimeTimeout)


def start_click_cap(clicks: DataFrame, passed_path: str, blacklist_path: str, checkpoint_path: str,
                    cap: int = 100, message: str = "Click over 100 times today.", **trigger) -> StreamingQuery:
    """Write passing clicks and blacklist warnings, one folder per micro-batch each."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        (batch.where(F.col("kind") == "pass").drop("kind", "day")
         .write.mode("overwrite").parquet(batch_folder(passed_path, batch_id)))
        (batch.where(F.col("kind") == "warning")
         .select("user_id", "ad_id", "day", F.timestamp_seconds("epoch_s").alias("ts"), "seq",
                 F.lit(message).alias("message"))
         .write.mode("overwrite").parquet(batch_folder(blacklist_path, batch_id)))
        batch.unpersist()

    return start(capped_clicks_stream(clicks, cap), write, checkpoint_path, **trigger)


def cap_batch(batch: DataFrame, batch_id: int, newest: int | None, out_root: str, cap: int = DAILY_CAP,
              keep_s: int = 86_400) -> DataFrame:
    """The clicks of one micro-batch that pass the cap, in order of ``seq``, across batches.

    How often each (user, ad, UTC day) has clicked passes from batch to batch in ``used``
    under ``out_root``, until ``keep_s`` after the end of its day; warnings of clicks over
    the cap go to ``blacklist``. A user's clicks beyond the cap are not shuffled.
    """
    rows = batch.withColumn("_day", utc_day_from_seconds("epoch_s"))
    clicked = rows.groupBy(*CAP_GROUP).agg(F.count(F.lit(1)).alias("used"))
    numbered = number_in_group(rows, CAP_GROUP, ["seq"], cap + 1)
    known = previous_batch(batch.sparkSession, f"{out_root}/used", batch_id)
    if known is None:
        numbered = numbered.withColumn("used", F.lit(0).cast("long"))
    else:
        clicked = clicked.unionByName(known).groupBy(*CAP_GROUP).agg(F.sum("used").alias("used"))
        numbered = numbered.join(known, CAP_GROUP, "left")
    place = F.col("_nth") + F.coalesce("used", F.lit(0))
    day_end = F.unix_seconds(F.col("_day").cast("timestamp")) + 86_400
    (clicked.where(day_end + keep_s > F.lit(newest)).select(*CAP_GROUP, F.least("used", F.lit(cap + 1)).alias("used"))
     .write.mode("overwrite").parquet(batch_folder(f"{out_root}/used", batch_id)))
    (numbered.where(place == cap + 1)
     .select("user_id", "ad_id", F.col("_day").alias("day"), ts_from_seconds("epoch_s").alias("ts"), "seq",
             F.lit(BLACKLIST_MESSAGE).alias("message"))
     .write.mode("overwrite").parquet(batch_folder(f"{out_root}/blacklist", batch_id)))
    return numbered.where(place <= cap)
