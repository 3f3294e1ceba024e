"""Per-key running counts kept as streaming state, emitted every bucket and
evicted by an event-time timer after a number of idle buckets.

``idle_state_stream`` runs ``applyInPandasWithState`` with event-time timeouts.
A bucket is final once the watermark passes its end; for every final bucket the
key's count so far is emitted while the key is in state.  After a final bucket
with no rows, a key with no rows in the last ``idle_buckets`` buckets is removed;
a later row starts it again from zero.

Every key in state has a row to emit in every bucket, and a call of the function
costs far more than the row.  So keys are dealt over groups: a group's state holds
each of its keys, and one timer, set to the end of the next bucket, serves them all
when no new rows arrive.
"""

from __future__ import annotations

import gc
import json
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from streamlens.operators.windows import seconds_of
from streamlens.session import ship_package

OUTPUT_SCHEMA = "bucket bigint, user_id bigint, n bigint"
# Per key of the group, as JSON: the key, its running count, the last bucket with rows, the
# last final bucket handled, and the not yet final buckets with their counts.
STATE_SCHEMA = "keys string"
KEY_GROUPS = 64


def close_buckets(key: list, last_final: int, idle_buckets: int) -> tuple[list, list[tuple[int, int]]]:
    """Take one key past every bucket up to ``last_final``; return its new state and the counts to emit."""
    n, active, emitted, pending = key
    if emitted is not None:
        start = emitted + 1
    elif pending:
        start = min(pending)
    else:
        start = last_final + 1
    rows = []
    b = start
    while b <= last_final:
        if b in pending:
            n = (n or 0) + pending.pop(b)
            active = b
        elif n is None:
            upcoming = [p for p in pending if p <= last_final]
            if not upcoming:
                break
            b = min(upcoming)
            continue
        elif b - active >= idle_buckets:
            n, active = None, None
            continue
        rows.append((b, n))
        b += 1
    if last_final >= start:
        emitted = last_final
    return [n, active, emitted, pending], rows


@cache
def freeze_loaded_modules() -> None:
    """Exempt everything loaded so far from garbage collection, once per process.

    A Python worker of Spark collects garbage after every task.  Each micro-batch starts
    two short tasks per part of the state, and walking pandas and the other loaded modules
    takes longer than their own work.
    """
    gc.collect()
    gc.freeze()


def make_idle_state_updater(bucket_s: int, idle_buckets: int):
    bucket_ms = bucket_s * 1000

    def update(_group: tuple, batches: Iterator[pd.DataFrame],
               state: GroupState) -> Iterator[pd.DataFrame]:
        freeze_loaded_modules()
        keys = {}
        if state.exists:
            for user, n, active, emitted, pending in json.loads(state.get[0]):
                keys[user] = [n, active, emitted, dict(pending)]
        for batch in batches:
            for user, b, c in zip(batch["user_id"].tolist(), batch["bucket"].tolist(), batch["n"].tolist()):
                _, _, emitted, pending = keys.setdefault(user, [None, None, None, {}])
                if emitted is None or b > emitted:
                    pending[b] = pending.get(b, 0) + c
        last_final = state.getCurrentWatermarkMs() // bucket_ms - 1
        kept, rows, ends = [], [], []
        for user, key in keys.items():
            (n, active, emitted, pending), counts = close_buckets(key, last_final, idle_buckets)
            rows.extend((b, user, c) for b, c in counts)
            if n is not None or pending:
                kept.append([user, n, active, emitted, list(pending.items())])
                ends.append(emitted + 2 if emitted is not None else min(pending) + 1)
        if kept:
            state.update((json.dumps(kept),))
            state.setTimeoutTimestamp(min(ends) * bucket_ms)
        elif state.exists:
            state.remove()
        if rows:
            yield pd.DataFrame(np.array(rows, dtype="int64"), columns=["bucket", "user_id", "n"])

    return update


def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows and latest time per key and bucket of each batch."""
    for batch in batches:
        counts = pa.Table.from_batches([batch]).group_by(["user_id", "bucket"]).aggregate([("ts", "max"), ([], "count_all")])
        yield from counts.select(["user_id", "bucket", "ts_max", "count_all"]).rename_columns(
            ["user_id", "bucket", "ts", "n"]).to_batches()


def idle_state_stream(rows: DataFrame, key: str = "user_a", ts: str = "ts",
                      bucket: int | str = 3600, idle_buckets: int = 3,
                      delay: str = "0 seconds") -> DataFrame:
    """The stateful stream of per-bucket counts with idle eviction (append mode).

    Rows are counted per key and bucket before the shuffle, one Arrow batch at a time, so
    a busy key doesn't send all its rows to the task that holds its state.
    """
    ship_package(rows.sparkSession)
    bucket_ms = seconds_of(bucket) * 1000
    kind = dict(rows.dtypes)[key]
    events = rows.where(F.col(ts).isNotNull() & F.col(key).isNotNull()).select(
        F.col(key).alias("user_id"), F.col(ts).alias("ts"),
        F.floor(F.unix_millis(ts) / bucket_ms).cast("bigint").alias("bucket"))
    counts = events.mapInArrow(count_per_batch, f"user_id {kind}, bucket bigint, ts timestamp, n bigint").withWatermark(
        "ts", delay)
    grouped = counts.withColumn("key_group", F.pmod(F.xxhash64("user_id"), F.lit(KEY_GROUPS)))
    final = grouped.groupBy("key_group").applyInPandasWithState(
        make_idle_state_updater(seconds_of(bucket), idle_buckets), OUTPUT_SCHEMA, STATE_SCHEMA,
        "append", GroupStateTimeout.EventTimeTimeout)
    return final.select(F.timestamp_millis(F.col("bucket") * bucket_ms).alias("bucket_start"), "user_id", "n")


WINDOW_COUNT_SCHEMA = "window_start_ms bigint, interaction string, n bigint"


def make_window_counter(window_ms: int):
    def update(key: tuple, batches: Iterator[pd.DataFrame],
               state: GroupState) -> Iterator[pd.DataFrame]:
        start_ms, code = int(key[0]), key[1]
        end_ms = start_ms + window_ms
        if state.hasTimedOut:
            (n,) = state.get
            state.remove()
            yield pd.DataFrame({"window_start_ms": [start_ms], "interaction": [code], "n": [n]})
            return
        rows = sum(len(batch) for batch in batches)
        # A row is late when its window ends at or before this batch's watermark.
        if end_ms <= state.getCurrentWatermarkMs():
            return
        n = int(state.get[0] if state.exists else 0) + int(rows)
        state.update((n,))
        state.setTimeoutTimestamp(int(end_ms))

    return update


def late_dropping_window_counts(rows: DataFrame, ts: str = "ts", key: str = "interaction",
                                window: int | str = 600, delay: str = "5 minutes") -> DataFrame:
    """Rows per tumbling window and key, dropping rows whose window ends at or
    before the micro-batch's watermark; each window is emitted once, when the
    watermark passes its end (append mode)."""
    ship_package(rows.sparkSession)
    window_ms = seconds_of(window) * 1000
    # Spark itself drops input rows whose watermarked time is at or before the
    # previous batch's watermark, which would drop rows the rule keeps.  The
    # watermark is therefore declared on ``ts + window`` with ``delay + window``:
    # its value stays max(ts) - delay, and Spark's own filter then only drops
    # rows whose window ended before that older watermark, which the rule
    # drops anyway.
    delay_s = seconds_of(delay)
    window_s = window_ms // 1000
    events = (rows.where(F.col(ts).isNotNull())
              .select((F.col(ts) + F.make_dt_interval(secs=F.lit(window_s))).alias("_wm_ts"),
                      F.col(key).alias("interaction"),
                      (F.floor(F.unix_millis(ts) / window_ms) * window_ms).cast("bigint")
                      .alias("window_start_ms"))
              .withWatermark("_wm_ts", f"{delay_s + window_s} seconds"))
    counts = events.groupBy("window_start_ms", "interaction").applyInPandasWithState(
        make_window_counter(window_ms), WINDOW_COUNT_SCHEMA, "n bigint", "append",
        GroupStateTimeout.EventTimeTimeout)
    return counts.select(F.timestamp_millis("window_start_ms").alias("window_start"),
                         "interaction", "n")
