"""A stored table with one row per key, updated by the micro-batches of a stream.

Of all rows with equal keys the table shows the one with the greatest (or
smallest) value of the ordering columns, so the order in which rows arrive
and the way they are cut into batches don't matter.

Each micro-batch writes one row per key it touched.  Every few batches the rows so
far are merged into a whole table, so reading looks at that and the few batches
after it.  A batch only reads what earlier batches wrote and overwrites its own
folder, so a retried batch changes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.streaming.runner import RunSummary, run_until_done


@dataclass(frozen=True)
class KeyedTable:
    """The table stored below ``path``.

    ``schema`` is the DDL of its columns.  A deletion is a row like any other, marked
    by one of its columns: it has to stay in the table to outlive older rows that are
    read after it.
    """

    path: str
    schema: str
    keys: tuple[str, ...]
    order: tuple[str, ...]
    keep_last: bool = True
    merge_every: int = 10

    def one_per_key(self, rows: DataFrame) -> DataFrame:
        """The row of each key that the table shows; equal orders are decided by the other columns."""
        values = [*self.order, *(c for c in rows.columns if c not in (*self.keys, *self.order))]
        pick = F.max if self.keep_last else F.min
        picked = rows.groupBy(*self.keys).agg(pick(F.struct(*values)).alias("_row"))
        return picked.select(*[F.col(c) if c in self.keys else F.col("_row")[c].alias(c) for c in rows.columns])

    def stored(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """Rows of the last whole table and of the batches after it; keys can repeat."""
        rows = spark.read.schema(f"{self.schema}, kind string, batch_id bigint").parquet(self.path)
        if before is not None:
            rows = rows.where(F.col("batch_id") < before)
        # A whole table without rows isn't seen here, but then there is nothing before it either.
        whole = rows.where("kind = 'whole'").select(F.max("batch_id")).first()[0] or 0
        return rows.where(F.col("batch_id") >= F.lit(whole)).drop("kind", "batch_id")

    def update(self, batch: DataFrame, batch_id: int) -> None:
        """Store one micro-batch."""
        kind = "changes" if batch_id % self.merge_every else "whole"
        if batch_id and kind == "whole":
            batch = batch.unionByName(self.stored(batch.sparkSession, batch_id))
        self.one_per_key(batch).write.mode("overwrite").parquet(f"{self.path}/kind={kind}/batch_id={batch_id}")

    def read(self, spark: SparkSession) -> DataFrame:
        """One row per key."""
        return self.one_per_key(self.stored(spark))

    def follow(self, stream: DataFrame, checkpoint: str) -> RunSummary:
        """Update the table from everything that ``stream`` holds now."""
        return run_until_done(stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(self.update))
