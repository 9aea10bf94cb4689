"""Arrival-order watermarks.

A stream job's watermark at a row is derived from the largest event time seen before
that row arrived. In batch this is an exclusive running maximum over arrival order,
which a plain window function would compute in one task for the whole table. Here the
arrival order is cut into ranges of about equal row counts: each range computes its
own running maximum in parallel, the small table of range maxima is scanned once, and
each row takes the larger of its in-range value and the maximum of all earlier ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


DEFAULT_ROWS_PER_RANGE = 1 << 20
MIN_ROWS_PER_RANGE = 1 << 12     # below this a range is not worth its own task
RANGES_PER_CORE = 2
MAX_CUTS = 128                   # boundaries taken from the data; finer ranges have equal width in between


def prior_max(df: DataFrame, order_cols: Sequence[str], value: Column, out_col: str,
              rows_per_range: int = DEFAULT_ROWS_PER_RANGE, sizing: DataFrame | None = None) -> DataFrame:
    """Add ``out_col``: the largest ``value`` over rows strictly earlier in arrival order.

    Arrival order is ``order_cols`` ascending; the first of them must be numeric or a
    timestamp. Rows that tie on a single order column (copies of one message) do not
    see each other. ``value`` may be null for rows that do not advance the watermark.
    The result is null when no earlier row has a value.

    ``sizing`` is a cheap frame holding the first order column (typically the raw log
    pruned to it) from which the ranges are sized, so sizing does not compute ``df``.
    Per-range maxima are taken from the running-max window's own output, which shares
    its shuffle, so ``df`` is computed once.
    """
    ranges, count = _cut(sizing if sizing is not None else df, order_cols[0], rows_per_range)
    staged = df.withColumn("_v", value).withColumn("_rng", ranges)
    w = Window.partitionBy("_rng").orderBy(*[F.col(c) for c in order_cols])
    if len(order_cols) == 1:
        frame = w.rangeBetween(Window.unboundedPreceding, -1)
    else:
        frame = w.rowsBetween(Window.unboundedPreceding, -1)
    within = staged.withColumn("_in", F.max("_v").over(frame))
    if count == 1:      # nothing lies before the only range
        return within.withColumn(out_col, F.col("_in")).drop("_v", "_rng", "_in")
    range_max = within.groupBy("_rng").agg(F.max("_v").alias("_rmax"))
    earlier = range_max.select(
        "_rng",
        F.max("_rmax").over(Window.orderBy("_rng").rowsBetween(Window.unboundedPreceding, -1)).alias("_before"))
    return (within.join(earlier, "_rng", "left")
            .withColumn(out_col, F.greatest(F.col("_in"), F.col("_before")))
            .drop("_v", "_rng", "_in", "_before"))


def _range_count(df: DataFrame, rows: int, rows_per_range: int) -> int:
    """Ranges of at most ``rows_per_range`` rows, and at least enough to keep every core
    busy while each range still holds a worthwhile number of rows."""
    by_size = -(-rows // rows_per_range)
    cores = df.sparkSession.sparkContext.defaultParallelism
    by_cores = min(cores * RANGES_PER_CORE, rows // MIN_ROWS_PER_RANGE)
    return max(1, by_size, by_cores)


def order_ranges(df: DataFrame, order_col: str, rows_per_range: int = DEFAULT_ROWS_PER_RANGE) -> Column:
    """A column that cuts a numeric or timestamp order column into ranges of about
    ``rows_per_range`` rows; null values are in the first range.

    The range of a row never decreases along the order, so per-range work can be stitched
    together in order. Boundaries are approximate quantiles, found by one small aggregate
    over the column, so a value far from all others does not move them. Beyond ``MAX_CUTS``
    ranges, each stretch between two quantiles is divided into parts of equal width.
    """
    return _cut(df, order_col, rows_per_range)[0]


def _cut(df: DataFrame, order_col: str, rows_per_range: int) -> tuple[Column, int]:
    """The column of :func:`order_ranges` and the number of ranges it cuts."""
    number = F.unix_micros(order_col) if dict(df.dtypes)[order_col] == "timestamp" else F.col(order_col).cast("long")
    shares = [i / MAX_CUTS for i in range(MAX_CUTS + 1)]
    stats = df.agg(F.count(number).alias("n"), F.percentile_approx(number, shares).alias("cuts")).first()
    if not stats["n"]:
        return F.lit(0).cast("long"), 1
    ranges = _range_count(df, stats["n"], rows_per_range)
    stretches = min(ranges, MAX_CUTS)
    cuts = sorted({stats["cuts"][i * MAX_CUTS // stretches] for i in range(stretches)})
    parts = -(-ranges // stretches)
    rank = F.lit(0).cast("long")
    for cut in cuts[1:]:
        rank = rank + (number >= F.lit(cut)).cast("long")
    if parts == 1:
        return F.coalesce(rank, F.lit(0).cast("long")), len(cuts)
    stops = [*cuts[1:], max(stats["cuts"][-1], cuts[-1]) + 1]
    starts, widths = F.array(*map(F.lit, cuts)), F.array(*[F.lit(max(1, -(-(b - a) // parts))) for a, b in zip(cuts, stops)])
    at = (rank + 1).cast("int")
    part = F.floor((number - F.element_at(starts, at)) / F.element_at(widths, at))
    rank = rank * parts + F.greatest(F.lit(0), F.least(part, F.lit(parts - 1)))
    return F.coalesce(rank, F.lit(0)).cast("long"), len(cuts) * parts


def running_total(df: DataFrame, group: Sequence[str], order_col: str | Sequence[str], value: Column, out_col: str,
                  ranges: Column) -> DataFrame:
    """Add ``out_col``: the sum of ``value`` over rows of the same group whose ``order_col``
    is at most this row's (ties included), for a numeric ``order_col``. Several order columns
    must order the rows totally.

    Each (group, range) sums in parallel; totals of earlier ranges come from the small
    table of per-range sums, so a large group is never sorted in one task. The per-range
    sums are the running sums' last values, read off the same window output. ``value``
    must not be negative.
    """
    part = [*group, "_rng"]
    staged = df.withColumn("_rng", ranges).withColumn("_val", value)
    w_in = (Window.partitionBy(*part).orderBy(order_col).rangeBetween if isinstance(order_col, str) else
            Window.partitionBy(*part).orderBy(*order_col).rowsBetween)(Window.unboundedPreceding, Window.currentRow)
    staged = staged.withColumn("_in", F.sum("_val").over(w_in))
    sums = staged.groupBy(*part).agg(F.max("_in").alias("_rsum"))
    w_before = Window.partitionBy(*group).orderBy("_rng").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select(*part, F.coalesce(F.sum("_rsum").over(w_before), F.lit(0)).alias("_before"))
    return (staged.join(before, part, "left")
            .withColumn(out_col, F.col("_in") + F.col("_before"))
            .drop("_rng", "_val", "_in", "_before"))
