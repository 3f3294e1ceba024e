"""Distinct counts per time window: exact two-step counts or HyperLogLog++.

A HyperLogLog++ sketch at 1% relative standard error keeps 16,384 registers
per group; in its small-range mode one register collision already moves an
estimate of 15 to 14, which is off by 7%.  The default here is therefore an
exact count in two aggregation steps -- distinct (window, key) pairs first,
combined inside each task before the shuffle, then a count per window -- which
shuffles each pair at most once per task and never gathers raw rows of a hot
key in one place.  Pass ``rsd`` to use the sketch when its error is acceptable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.operators.windows import bucket_start


def distinct_per_window(df: DataFrame, ts: str, size: int | str, key: str, start_col: str,
                        out_col: str, rsd: float | None = None) -> DataFrame:
    """Distinct non-null ``key`` values per tumbling window of ``ts``."""
    rows = df.where(F.col(ts).isNotNull() & F.col(key).isNotNull()).select(
        bucket_start(ts, size).alias(start_col), key)
    if rsd is not None:
        return rows.groupBy(start_col).agg(F.approx_count_distinct(key, rsd).alias(out_col))
    pairs = rows.select(start_col, key).distinct()
    return pairs.groupBy(start_col).agg(F.count(F.lit(1)).alias(out_col))
