"""Start, drive and finish streaming queries.

``run_until_done`` starts a query with the *available-now* trigger: it
processes everything present in its sources (in as many micro-batches as the
source options ask for), commits each batch to the checkpoint and stops by
itself.  Restarting it with the same checkpoint processes only what arrived
since, so a stopped job resumes with nothing lost or counted twice.

``run_with_state`` does the same for queries that keep state, and bounds the number of
parts that the state is cut into.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


@dataclass
class RunSummary:
    """What one run of a streaming query did."""

    query_id: str
    run_id: str
    batches: int
    input_rows: int


def run_until_done(writer: DataStreamWriter, timeout_s: float | None = None) -> RunSummary:
    """Run ``writer`` over all currently available input, then stop.

    Raises the query's own error if it failed.
    """
    query = writer.trigger(availableNow=True).start()
    return finish(query, timeout_s)


def start_with_state(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start ``writer`` with its state in at most one part per core.

    Every micro-batch loads and commits files for every part, however few rows it has,
    so parts beyond the cores only cost time.  A restarted query keeps the number that
    its checkpoint was made with.
    """
    before = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, str(min(int(before), spark.sparkContext.defaultParallelism)))
    try:
        return writer.start()
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, before)


def run_with_state(spark: SparkSession, writer: DataStreamWriter) -> RunSummary:
    """``run_until_done`` for a query that keeps state."""
    return finish(start_with_state(spark, writer.trigger(availableNow=True)))


def finish(query: StreamingQuery, timeout_s: float | None = None) -> RunSummary:
    """Wait for an available-now query to end and summarise its progress."""
    if timeout_s is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout_s):
        query.stop()
        raise TimeoutError(f"streaming query {query.id} did not finish in {timeout_s} s")
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query {query.id} failed: {error}")
    progress = [p for p in query.recentProgress if p.get("numInputRows") is not None]
    return RunSummary(
        query_id=str(query.id),
        run_id=str(query.runId),
        batches=len({p["batchId"] for p in progress if p["numInputRows"] > 0}),
        input_rows=sum(int(p["numInputRows"]) for p in progress),
    )


def run_every(writer: DataStreamWriter, interval: str) -> StreamingQuery:
    """Start ``writer`` with a processing-time trigger (e.g. ``"10 seconds"``)."""
    return writer.trigger(processingTime=interval).start()
