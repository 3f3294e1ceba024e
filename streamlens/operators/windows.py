"""Time buckets and sliding windows over a timestamp column.

Windows are half-open ``[start, end)`` and aligned to multiples of their slide
since 1970-01-01 UTC (plus an optional offset), computed from epoch
microseconds so the result never depends on the session time zone.

Sliding aggregates are computed in two steps: first per *step bucket* (the
greatest common divisor of length, slide and offset), then each bucket's
partial result is copied into the ``ceil(length / slide)`` windows covering
it.  Copying aggregated buckets instead of raw rows keeps the expansion
proportional to the number of distinct (bucket, key) pairs, not to the
number of input rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.functions.text import as_column

MICROS = 1_000_000


def seconds_of(interval: int | str) -> int:
    """Seconds of an interval given as seconds or as ``"<n> <unit>"``."""
    if isinstance(interval, int):
        return interval
    amount, unit = interval.split()
    unit = unit.rstrip("s").lower()
    factor = {"second": 1, "minute": 60, "hour": 3600, "day": 86400, "week": 604800}[unit]
    return int(amount) * factor


def bucket_start(ts: Column | str, size: int | str, offset: int | str = 0) -> Column:
    """Start of the tumbling bucket ``[start, start + size)`` holding ``ts``."""
    size_us = seconds_of(size) * MICROS
    offset_us = seconds_of(offset) * MICROS
    micros = F.unix_micros(as_column(ts))
    return F.timestamp_micros(micros - F.pmod(micros - F.lit(offset_us), F.lit(size_us)))


def end_aligned_offset(length: int | str, slide: int | str) -> int:
    """Start offset that puts window *ends* on multiples of the slide."""
    return (-seconds_of(length)) % seconds_of(slide)


def window_col(ts: Column | str, length: int | str, slide: int | str,
               offset: int | str = 0) -> Column:
    """Spark's sliding ``window`` struct (``start``, ``end``) for ``ts``."""
    length_s, slide_s, offset_s = seconds_of(length), seconds_of(slide), seconds_of(offset)
    return F.window(as_column(ts), f"{length_s} seconds", f"{slide_s} seconds",
                    f"{offset_s % slide_s} seconds")


@dataclass(frozen=True)
class Agg:
    """A decomposable aggregate: ``count`` of rows, ``count_if`` of a condition,
    ``sum``, ``min`` or ``max`` of an expression."""

    name: str
    kind: str
    expr: Column | None = None

    def partial(self) -> Column:
        if self.kind == "count":
            return F.count(F.lit(1)).alias(self.name)
        if self.kind == "count_if":
            return F.count_if(self.expr).alias(self.name)
        return getattr(F, self.kind)(self.expr).alias(self.name)

    def merge(self) -> Column:
        col = F.col(self.name)
        if self.kind in ("count", "count_if"):
            return F.sum(col).cast("bigint").alias(self.name)
        return getattr(F, self.kind)(col).alias(self.name)


def sliding_aggregate(df: DataFrame, ts: str, length: int | str, slide: int | str,
                      keys: Sequence[str], aggs: Sequence[Agg], offset: int | str = 0,
                      start_col: str = "window_start", end_col: str = "window_end") -> DataFrame:
    """Aggregate ``aggs`` per sliding window and ``keys``.

    Rows with a null ``ts`` belong to no window.  Only windows holding at
    least one row are returned.  A streaming ``df`` is aggregated in one step
    (Spark keeps the per-window state), a table in two (per step bucket,
    then per window).
    """
    length_s, slide_s = seconds_of(length), seconds_of(slide)
    offset_s = seconds_of(offset) % slide_s
    if slide_s > length_s:
        raise ValueError("the slide must not exceed the window length")
    if df.isStreaming:
        win = window_col(ts, length_s, slide_s, offset_s)
        return (df.groupBy(win.alias("_w"), *keys).agg(*[a.partial() for a in aggs])
                .select(F.col("_w.start").alias(start_col), F.col("_w.end").alias(end_col),
                        *keys, *[F.col(a.name).cast("bigint") if a.kind in ("count", "count_if")
                                 else F.col(a.name) for a in aggs]))
    step = math.gcd(math.gcd(length_s, slide_s), offset_s or slide_s)
    per_bucket = (df.where(F.col(ts).isNotNull())
                  .groupBy(bucket_start(ts, step, offset_s).alias("_bucket"), *keys)
                  .agg(*[a.partial() for a in aggs]))
    win = window_col("_bucket", length_s, slide_s, offset_s)
    return (per_bucket
            .groupBy(win.start.alias(start_col), win.end.alias(end_col), *keys)
            .agg(*[a.merge() for a in aggs]))


def tumbling_aggregate(df: DataFrame, ts: str, size: int | str, keys: Sequence[str],
                       aggs: Sequence[Agg], start_col: str = "bucket_start") -> DataFrame:
    """Aggregate per tumbling bucket of ``ts`` and ``keys``; null times are skipped."""
    return (df.where(F.col(ts).isNotNull())
            .groupBy(bucket_start(ts, size).alias(start_col), *keys)
            .agg(*[a.partial() for a in aggs]))


def assign_windows(df: DataFrame, ts: str, length: int | str, slide: int | str,
                   offset: int | str = 0, start_col: str = "window_start",
                   end_col: str = "window_end") -> DataFrame:
    """Repeat each row once for every window covering its ``ts``."""
    win = window_col(ts, length, slide, offset)
    return (df.where(F.col(ts).isNotNull())
            .select(win.start.alias(start_col), win.end.alias(end_col), *df.columns))
