"""Streaming page rankings with allowed lateness, and the lateness audit.

Lines arrive in micro-batches in line order. Each batch takes the largest request time
seen by earlier batches from a one-row carry table, extends it through the batch in line
order (the distributed running maximum of ``prior_max``), and so gives every line the
watermark the per-line definition asks for. From there:

* every line gets its audit status (``on_time``, ``late``, ``too_late``, ``malformed``);
* every accepted (line, window) pair adds one to its page's count in that window. Each batch
  writes the counts of all windows that can still change and reads only those of the batch
  before, so its cost follows the open windows, not the history;
* a window gets a complete top-N ranking when the watermark closes it, and a revised one for
  each later batch with accepted late lines. The newest ranking per window is the current one.

All outputs are written per batch id and replaced when a batch is replayed after a
restart, so the stream resumes from its checkpoint without counting a line twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.functions.urls import is_page_request
from eventide.operators.arrival import prior_max
from eventide.operators.ranking import top_n
from eventide.plans.weblog import DISORDER_MS, LATENESS_MS, URL_SLIDE_MS, URL_WINDOW_MS
from eventide.sources.access_log import MALFORMED, OK, number_lines, parse_access_lines
from eventide.streaming.runner import batch_folder, previous_batch, start


def start_page_rankings(lines: DataFrame, out_root: str, checkpoint_path: str, n: int = 5,
                        size_ms: int = URL_WINDOW_MS, slide_ms: int = URL_SLIDE_MS,
                        disorder_ms: int = DISORDER_MS, lateness_ms: int = LATENESS_MS, **trigger) -> StreamingQuery:
    """Maintain ``counts`` of open windows, ``rankings`` (one per closed window and change),
    ``audit`` and the ``carry`` of the largest request time under ``out_root``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        carried = previous_batch(spark, f"{out_root}/carry", batch_id)
        before = carried.first()["max_ms"] if carried is not None else None
        parsed = parse_access_lines(number_lines(batch, batch_id)).persist()
        ok = parsed.where(F.col("status") == OK).withColumn("t_ms", F.unix_millis("ts"))
        seen = prior_max(ok, ["line_no"], F.col("t_ms"), "_seen")
        if before is not None:
            seen = seen.withColumn("_seen", F.greatest(F.col("_seen"), F.lit(before)))
        lines_wm = seen.withColumn("wm_ms", F.col("_seen") - disorder_ms).persist()
        pane = F.col("t_ms") - F.pmod(F.col("t_ms"), F.lit(slide_ms))
        wm = F.col("wm_ms")
        status = (F.when(wm.isNotNull() & (pane + size_ms - 1 + lateness_ms <= wm), F.lit("too_late"))
                  .when(wm.isNotNull() & (pane + slide_ms - 1 <= wm), F.lit("late"))
                  .otherwise(F.lit("on_time")))
        audit = lines_wm.select("line_no", "ts", status.alias("status")).unionByName(
            parsed.where(F.col("status") == MALFORMED).select("line_no", "ts", "status"))
        audit.write.mode("overwrite").parquet(batch_folder(f"{out_root}/audit", batch_id))
        # Accepted pairs: window ends e with e - 1 + lateness > wm, among the line's windows.
        first = F.greatest(pane + slide_ms, F.coalesce(wm - lateness_ms + 2, pane + slide_ms))
        first = first + F.pmod(F.lit(slide_ms) - F.pmod(first, F.lit(slide_ms)), F.lit(slide_ms))
        pairs = (lines_wm.where(is_page_request("method", "url"))
                 .withColumn("_first", first).where(F.col("_first") <= pane + size_ms)
                 .select("url", F.explode(F.sequence("_first", pane + size_ms, F.lit(slide_ms).cast("long")))
                         .alias("window_end")))
        increments = pairs.groupBy("window_end", "url").agg(F.count(F.lit(1)).alias("add"))
        newest = ok.agg(F.max("t_ms").alias("max_ms")).first()["max_ms"]
        carry = max((v for v in (before, newest) if v is not None), default=None)
        old_wm, new_wm = (v - disorder_ms if v is not None else -1 for v in (before, carry))
        known = previous_batch(spark, f"{out_root}/counts", batch_id)
        if known is None:
            known = increments.select("window_end", "url", F.lit(0).cast("long").alias("cnt")).limit(0)
        counts = (known.join(increments, ["window_end", "url"], "full_outer")
                  .select("window_end", "url", (F.coalesce("cnt", F.lit(0)) + F.coalesce("add", F.lit(0))).alias("cnt"),
                          F.col("add").isNotNull().alias("_new")).persist())
        (counts.where(F.col("window_end") - 1 + lateness_ms > new_wm).drop("_new")
         .write.mode("overwrite").parquet(batch_folder(f"{out_root}/counts", batch_id)))
        changed = counts.groupBy("window_end").agg(F.bool_or("_new").alias("_new")).where(
            (F.col("window_end") - 1 <= new_wm) & (F.col("_new") | (F.col("window_end") - 1 > old_wm)))
        ranked = top_n(counts.join(changed.select("window_end"), "window_end", "left_semi"), ["window_end"],
                       [F.col("cnt").desc(), F.col("url").asc()], n)
        (ranked.select(F.timestamp_millis("window_end").alias("window_end"), "rank", "url", "cnt")
         .write.mode("overwrite").parquet(batch_folder(f"{out_root}/rankings", batch_id)))
        spark.createDataFrame([(carry,)], "max_ms long").write.mode("overwrite").parquet(
            batch_folder(f"{out_root}/carry", batch_id))
        for frame in (counts, lines_wm, parsed):
            frame.unpersist()

    return start(lines, write, checkpoint_path, **trigger)


def read_current_rankings(spark: SparkSession, out_root: str) -> DataFrame:
    """The newest complete ranking of every window."""
    rankings = spark.read.parquet(f"{out_root}/rankings")
    newest = rankings.groupBy("window_end").agg(F.max("batch_id").alias("batch_id"))
    return rankings.join(newest, ["window_end", "batch_id"]).select("window_end", "rank", "url", "cnt")


def read_audit(spark: SparkSession, out_root: str) -> DataFrame:
    return spark.read.parquet(f"{out_root}/audit").select("line_no", "ts", "status")
