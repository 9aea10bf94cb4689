"""Sliding and tumbling window aggregation over integer event times.

A sliding window of ``size`` that advances by ``slide`` puts each row into
``k = size / slide`` windows. Spark's ``window()`` expands every input row into all of
them before aggregating, which at 720 windows per row multiplies the shuffle by 720.

Here rows are first aggregated into panes (one slide wide) per key, with map-side
partial aggregation. A pane then only marks where its contribution starts and stops
along the window-end axis: ``+count`` at the first window that holds it and ``-count``
after the last. A running sum of the marks at each end gives every window's total, and
each stretch of windows with the same non-zero total is expanded straight into output
rows. The window-end axis is cut into blocks of at least ``k`` ends, so a pane touches
at most two blocks and the running sums are partitioned by (key, block): one hot key
spreads over as many tasks as it has blocks, and the shuffle carries at most four marks
per pane instead of ``k`` copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.time import floor_to
from eventide.session import spread

MIN_BLOCK_ENDS = 4096   # window ends per block of the running sums, at least k


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _ceil_div(c: Column, d: int) -> Column:
    """Smallest integer q with q * d >= c, exact for BIGINT."""
    return ((c + F.lit(d - 1) - F.pmod(c + F.lit(d - 1), F.lit(d))) / F.lit(d)).cast("bigint")


def _floor_div(c: Column, d: int) -> Column:
    return ((c - F.pmod(c, F.lit(d))) / F.lit(d)).cast("bigint")


def sliding_window_aggregate(df: DataFrame, keys: Sequence[str], time_col: str | Column,
                             size: int, slide: int,
                             sums: dict[str, Column] | None = None,
                             min_end: str | Column | None = None,
                             block_ends: int | None = None,
                             sizing: DataFrame | None = None, sparse: bool = False) -> DataFrame:
    """Count rows (and sum expressions) per key and sliding window.

    ``time_col`` is an integer event time; ``size`` and ``slide`` are in its unit and
    ``size`` must be a multiple of ``slide``. Windows start at multiples of ``slide``
    and hold rows with ``start <= t < end``; only windows holding a row are returned.

    ``min_end`` optionally gives, per row, the earliest window end (inclusive, in the
    time unit) that still accepts the row; rows are left out of earlier windows. This
    expresses watermark-based lateness without a stream.

    ``sizing`` is a cheap frame with at least as many rows (typically the raw log), which are
    counted to size the tasks, so sizing does not compute ``df``.

    ``sparse`` says that there are many keys, so that few rows share a pane. Counting panes before
    the shuffle would then save little and hold a whole file split in memory. Rows are dealt to
    small tasks first, and counted there.

    Returns ``keys..., window_start, window_end`` (integers in the time unit), ``cnt``
    and one column per entry of ``sums``.
    """
    if size % slide != 0:
        raise ValueError("window size must be a multiple of the slide")
    k = size // slide
    width = max(k, block_ends or MIN_BLOCK_ENDS)
    sums = sums or {}
    measures = ["cnt", *[f"_m_{name}" for name in sums]]
    t = _col(time_col)
    staged = df.select(*[F.col(c) for c in keys],
                       _floor_div(t, slide).alias("_pane"),
                       *([] if min_end is None else [_ceil_div(_col(min_end), slide).alias("_min_end")]),
                       *[expr.alias(f"_m_{name}") for name, expr in sums.items()])
    pane_keys = [*keys, "_pane"] + ([] if min_end is None else ["_min_end"])
    rows = (df if sizing is None else sizing).count()
    panes = (spread(staged, pane_keys, rows, streamed=True) if sparse else staged).groupBy(*pane_keys).agg(
        F.count(F.lit(1)).alias("cnt"), *[F.sum(f"_m_{name}").alias(f"_m_{name}") for name in sums])
    # Window ends are numbered by index e (end = e * slide); a pane p lies in ends p+1 .. p+k.
    first = F.col("_pane") + 1
    if min_end is not None:
        first = F.greatest(first, F.coalesce(F.col("_min_end"), first))
    spans = (panes.withColumn("_first", first).withColumn("_last", F.col("_pane") + k)
             .where(F.col("_first") <= F.col("_last")))
    spans = spans.withColumn("_blk", F.explode(F.sequence(_floor_div(F.col("_first"), width),
                                                          _floor_div(F.col("_last"), width))))
    lo = F.greatest(F.col("_first"), F.col("_blk") * width)
    hi = F.least(F.col("_last"), (F.col("_blk") + 1) * width - 1)
    marks = spans.select(*[F.col(c) for c in keys], "_blk", F.explode(F.array(
        F.struct(lo.alias("pos"), *[F.col(m).alias(m) for m in measures]),
        F.struct((hi + 1).alias("pos"), *[(-F.col(m)).alias(m) for m in measures]))).alias("_mk"))
    marks = marks.select(*[F.col(c) for c in keys], "_blk", "_mk.*")
    part = [*keys, "_blk"]
    in_order = Window.partitionBy(*part).orderBy("pos")
    upto = in_order.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    totals = spread(marks, part, rows).select(*part, "pos", F.lead("pos").over(in_order).alias("_next"),
                                        *[F.sum(m).over(upto).alias(m) for m in measures])
    # Of marks at the same end, only the last is followed by a later one.
    runs = totals.where((F.col("_next") > F.col("pos")) & (F.col("cnt") > 0))
    out = runs.select(*[F.col(c) for c in keys],
                      F.explode(F.sequence(F.col("pos"), F.col("_next") - 1)).alias("_end"),
                      *measures)
    return out.select(*[F.col(c) for c in keys],
                      ((F.col("_end") - k) * slide).alias("window_start"),
                      (F.col("_end") * slide).alias("window_end"),
                      "cnt", *[F.col(f"_m_{name}").alias(name) for name in sums])


def tumbling_window_key(time_col: str | Column, size: int) -> Column:
    """Start of the tumbling window of ``size`` holding an integer event time."""
    return floor_to(_col(time_col), size)
