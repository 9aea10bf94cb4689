"""Ordered neighbours within a key, without sending a hot key to one task.

Sequence rules ("a failure right after a failure", "the first payment after a
creation") look at a row's neighbours in its key's order. A window partitioned by the
key alone would sort all rows of a key in one task, and one account or order can hold
a large share of a log. Both operators here partition by (key, block) instead, where
the block is a coarse, order-preserving bucket such as the hour of the event time.
Neighbours inside a block come from that window directly. Only the few rows at the
edges of each block need neighbours from other blocks, and those are found among
small per-block summaries: at most 2k edge rows per block for ``previous_rows`` and one
row per block for ``next_match``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def previous_rows(df: DataFrame, keys: Sequence[str], order: Sequence[Column], block: Column,
                  k: int, cols: Sequence[str], prefix: str = "prev") -> DataFrame:
    """Add ``{prefix}{j}_{c}`` for j = 1..k: column ``c`` of the j-th row before each row
    in its key's order (null when there is none).

    ``order`` must be a total order of the key's rows up to identical copies, and
    ``block`` must not decrease along it.
    """
    part = [*keys, "_blk"]
    staged = df.withColumn("_blk", block)
    w_blk = Window.partitionBy(*part).orderBy(*order)
    staged = (staged.withColumn("_pos", F.row_number().over(w_blk))
              .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*part))))
    lag_names = [f"{prefix}{j}_{c}" for j in range(1, k + 1) for c in cols]

    def with_lags(frame: DataFrame, w: Window) -> DataFrame:
        return frame.select("*", *[F.lag(c, j).over(w).alias(f"{prefix}{j}_{c}")
                                   for j in range(1, k + 1) for c in cols])

    inner = with_lags(staged, w_blk).where(F.col("_pos") > k)
    # Rows within k of either end of a block; the first k of each block need
    # neighbours from earlier blocks, which are among earlier blocks' last k rows.
    edges = staged.where((F.col("_pos") <= k) | (F.col("_pos") > F.col("_n") - k))
    w_key = Window.partitionBy(*keys).orderBy(F.col("_blk"), F.col("_pos"))
    heads = with_lags(edges, w_key).where(F.col("_pos") <= k)
    out_cols = [*df.columns, *lag_names]
    return inner.select(*out_cols).unionByName(heads.select(*out_cols))


def next_match(df: DataFrame, keys: Sequence[str], order: Sequence[str], block: Column,
               is_target: Column, cols: Sequence[str], out_col: str) -> DataFrame:
    """Add struct ``out_col`` holding ``order`` and ``cols`` of the first later row of the same
    key, in ``order``, for which ``is_target`` holds (null when there is none).

    ``order`` columns must order rows totally (ties only among identical copies, which
    are then not later than one another), and ``block`` must not decrease along them.
    """
    part = [*keys, "_blk"]
    target = F.when(is_target, F.struct(*[F.col(c) for c in order], *[F.col(c) for c in cols]))
    staged = df.withColumn("_blk", block).withColumn("_tgt", target)
    # Walking backwards, the last target seen is the nearest later one. With one order column
    # the frame also passes over copies, which do not match each other.
    backwards = Window.partitionBy(*part).orderBy(*[F.col(c).desc() for c in order])
    seen = (backwards.rangeBetween if len(order) == 1 else backwards.rowsBetween)(Window.unboundedPreceding, -1)
    staged = staged.withColumn("_in", F.last("_tgt", ignorenulls=True).over(seen))
    firsts = staged.groupBy(*part).agg(F.min("_tgt").alias("_first"))
    w_later = Window.partitionBy(*keys).orderBy(F.desc("_blk")).rowsBetween(Window.unboundedPreceding, -1)
    later = firsts.select(*part, F.last("_first", ignorenulls=True).over(w_later).alias("_later"))
    return (staged.join(later, part, "left")
            .withColumn(out_col, F.coalesce(F.col("_in"), F.col("_later")))
            .drop("_blk", "_tgt", "_in", "_later"))


def previous_match(df: DataFrame, keys: Sequence[str], order: Sequence[str], block: Column, is_target: Column,
                   cols: Sequence[str], out_col: str, or_same: bool = False) -> DataFrame:
    """Add struct ``out_col`` holding ``order`` and ``cols`` of the last earlier row of the same
    key, in ``order``, for which ``is_target`` holds (null when there is none).

    With ``or_same``, rows that are equal in ``order`` match too, the row itself included;
    there must be one order column then. ``order`` and ``block`` are as for ``next_match``.
    """
    if or_same and len(order) > 1:
        raise ValueError("rows equal in order can only be told apart by one order column")
    part = [*keys, "_blk"]
    target = F.when(is_target, F.struct(*[F.col(c) for c in order], *[F.col(c) for c in cols]))
    staged = df.withColumn("_blk", block).withColumn("_tgt", target)
    forwards = Window.partitionBy(*part).orderBy(*[F.col(c).asc() for c in order])
    seen = (forwards.rangeBetween if len(order) == 1 else forwards.rowsBetween)(
        Window.unboundedPreceding, Window.currentRow if or_same else -1)
    staged = staged.withColumn("_in", F.last("_tgt", ignorenulls=True).over(seen))
    lasts = staged.groupBy(*part).agg(F.max("_tgt").alias("_last"))
    w_earlier = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    earlier = lasts.select(*part, F.last("_last", ignorenulls=True).over(w_earlier).alias("_earlier"))
    return (staged.join(earlier, part, "left")
            .withColumn(out_col, F.coalesce(F.col("_in"), F.col("_earlier")))
            .drop("_blk", "_tgt", "_in", "_earlier"))
