"""Per-group top-k and global rankings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                    k: int, rank_col: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each group by ``order``, numbered from 1.

    ``order`` must end in a unique tie-breaker so ranks are reproducible.
    Spark plans ``row_number() <= k`` as a group limit, so each task keeps at
    most ``k`` rows per group before the shuffle.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= k))


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows of the whole table by ``order`` (a take-ordered plan)."""
    return df.orderBy(*order).limit(k)
