"""Keyed state with idle eviction, evaluated over a whole table.

The stream form keeps one state value per key and a timer (see
``streamlens.streaming.state``).  Over a table the same result follows from
the per-key series of active buckets: a key's state lives from its first
active bucket until ``idle_buckets`` buckets pass with no rows, and restarts
from zero at the next row after that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamlens.operators.running import bucket_span
from streamlens.operators.windows import MICROS, seconds_of
from streamlens.session import materialize


def idle_evicting_counts(counts: DataFrame, key: str, bucket_col: str, value_col: str,
                         step: int | str, idle_buckets: int = 3) -> DataFrame:
    """Per bucket, every key in state with its running total since (re)creation.

    ``counts`` holds one row per key and active bucket.  After a bucket with
    no rows for a key, the key is evicted when none of the last
    ``idle_buckets`` buckets (that one included) had rows; buckets run from
    the first to the last bucket of the data.
    """
    counts = materialize(counts)
    span = bucket_span(counts, bucket_col)
    if span is None:
        return counts.select(bucket_col, key, F.col(value_col).cast("bigint")).limit(0)
    step_us = seconds_of(step) * MICROS
    last_us = span[1]
    by_key = Window.partitionBy(key).orderBy("_us")
    active = counts.select(key, F.unix_micros(bucket_col).alias("_us"), value_col)
    active = (active
              .withColumn("_prev", F.lag("_us").over(by_key))
              .withColumn("_next", F.lead("_us").over(by_key))
              .withColumn("_new", F.when(F.col("_prev").isNull()
                                         | (F.col("_us") - F.col("_prev") > idle_buckets * step_us), 1)
                          .otherwise(0))
              .withColumn("_life", F.sum("_new").over(
                  by_key.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    by_life = (Window.partitionBy(key, "_life").orderBy("_us")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    active = active.withColumn("_n", F.sum(value_col).over(by_life))
    # The state shows at this bucket and each following bucket until the next
    # active bucket, the eviction, or the end of the data, whichever is first.
    until = F.least(F.coalesce(F.col("_next") - step_us, F.lit(last_us)),
                    F.col("_us") + (idle_buckets - 1) * step_us,
                    F.lit(last_us))
    shown = active.select(F.explode(F.sequence(F.col("_us"), until, F.lit(step_us))).alias("_b"),
                          key, "_n")
    return shown.select(F.timestamp_micros("_b").alias(bucket_col), F.col(key),
                        F.col("_n").cast("bigint").alias(value_col))
