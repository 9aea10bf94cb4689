"""Frequency caps: pass the first ``cap`` events of each group, in arrival order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_in_group(df: DataFrame, group: Sequence[str | Column], order: Sequence[str],
                    limit: int, col: str = "_nth") -> DataFrame:
    """Keep the first ``limit`` rows of each group in ``order``, numbered from 1 in ``col``.

    The ``row_number() <= limit`` shape lets Spark cut each group to ``limit`` rows in
    every map task before the shuffle, so a user who clicks millions of times costs a
    bounded amount of shuffle and sort.
    """
    w = Window.partitionBy(*group).orderBy(*[F.col(c) for c in order])
    return df.withColumn(col, F.row_number().over(w)).where(F.col(col) <= limit)


def within_cap(df: DataFrame, group: Sequence[str | Column], order: Sequence[str], cap: int) -> DataFrame:
    """The rows that pass the cap: the first ``cap`` of each group."""
    return number_in_group(df, group, order, cap).drop("_nth")


def cap_crossings(df: DataFrame, group: Sequence[str | Column], order: Sequence[str], cap: int) -> DataFrame:
    """The first row over the cap of each group, the (cap + 1)-th, where there is one."""
    return number_in_group(df, group, order, cap + 1).where(F.col("_nth") == cap + 1).drop("_nth")
