"""Joins of two event streams on a shared id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def interval_join(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str,
                  lower: int, upper: int, bucket: int | None = None) -> DataFrame:
    """All pairs with equal ``key`` and ``left_time + lower <= right_time <= left_time + upper``.

    Many to many: repeated rows on either side give repeated pairs. Columns are
    ``key`` then the other columns of both sides, which must not clash. Times are
    integers (for instance epoch seconds).

    The equi-join key is (``key``, time bucket): a right row sits in the bucket of its
    time, and a left row is copied into the buckets its interval touches, at most two
    when ``bucket`` (default ``upper - lower``) is at least the interval's length. Each
    pair meets in exactly one bucket, and a key with many rows is only compared
    against rows that are close in time, not against the whole key.
    """
    width = max(1, bucket or (upper - lower))
    lt, rt = F.col(f"l.{left_time}"), F.col(f"r.{right_time}")
    lo, hi = F.col(left_time) + F.lit(lower), F.col(left_time) + F.lit(upper)
    l_side = left.withColumn("_bkt", F.explode(F.sequence(_floor_div(lo, width), _floor_div(hi, width))))
    r_side = right.withColumn("_bkt", _floor_div(F.col(right_time), width))
    cond = ((F.col(f"l.{key}") == F.col(f"r.{key}")) & (F.col("l._bkt") == F.col("r._bkt"))
            & (rt >= lt + F.lit(lower)) & (rt <= lt + F.lit(upper)))
    joined = l_side.alias("l").join(r_side.alias("r"), cond, "inner")
    cols = [F.col(f"l.{key}").alias(key)]
    cols += [F.col(f"l.{c}") for c in left.columns if c != key]
    cols += [F.col(f"r.{c}") for c in right.columns if c != key]
    return joined.select(*cols)


def _floor_div(c: Column, d: int) -> Column:
    """Largest integer q with q * d <= c, exact for BIGINT."""
    return ((c - F.pmod(c, F.lit(d))) / F.lit(d)).cast("bigint")


def first_per_key(df: DataFrame, key: str, order: list[str], cols: list[str], prefix: str) -> DataFrame:
    """One row per key: the columns of the first row by ``order``.

    ``min`` over a struct led by the order columns is an ordinary aggregate, so it is
    combined map-side and a hot key adds no skew.
    """
    first = F.min(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in cols])).alias("_first")
    return df.groupBy(key).agg(first).select(
        key, *[F.col(f"_first.{c}").alias(f"{prefix}{c}") for c in [*order, *cols]])
