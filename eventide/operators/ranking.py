"""Top-N per group.

``row_number() <= n`` over a partitioned window lets Spark insert a partial group limit
before the shuffle, so each map task forwards at most ``n`` rows per group whatever the
group's size, and a hot group never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], n: int,
          rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of each group under a total order, numbered from 1.

    ``order`` must make ranks unique (for instance count descending, then key
    ascending), so the result does not depend on partitioning.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)
