"""Per-micro-batch transforms of one stream or of two streams together."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.streaming import sinks
from streamlens.streaming.runner import RunSummary, run_until_done

SIDE = "_side"


def transform_each_batch(stream: DataFrame, fn: Callable[[DataFrame], DataFrame], path: str,
                         checkpoint: str, finite: bool = True):
    """Run ``fn`` on every micro-batch and write its result to the batch's folder."""
    writer = sinks.to_batch_folders(stream, path, checkpoint, transform=fn)
    return run_until_done(writer) if finite else writer.start()


def tag_and_union(left: DataFrame, right: DataFrame) -> DataFrame:
    """One stream carrying the rows of both, tagged ``left`` or ``right``.

    Both inputs must have the same columns.
    """
    return (left.withColumn(SIDE, F.lit("left"))
            .unionByName(right.withColumn(SIDE, F.lit("right"))))


def run_paired_batches(left: DataFrame, right: DataFrame,
                       fn: Callable[[DataFrame, DataFrame], DataFrame], path: str,
                       checkpoint: str) -> RunSummary:
    """Apply ``fn(left_batch, right_batch)`` to the rows the two streams deliver
    in the same micro-batch, writing each result to the batch's folder."""
    def split_and_apply(batch: DataFrame) -> DataFrame:
        return fn(batch.where(F.col(SIDE) == "left").drop(SIDE),
                  batch.where(F.col(SIDE) == "right").drop(SIDE))
    writer = sinks.to_batch_folders(tag_and_union(left, right), path, checkpoint,
                                    transform=split_and_apply)
    return run_until_done(writer)
