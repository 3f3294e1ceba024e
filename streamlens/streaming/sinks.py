"""Sinks whose output survives retries and restarts.

Micro-batch output is written to a folder named by the batch id and
*overwritten* there, so a batch that is retried after a failure replaces
its own rows instead of adding copies.  Readers then pick the rows they need:
all batches (an append log), the newest row per key (a keyed history), or
the newest batch (a snapshot of a complete result).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

BATCH_COL = "batch_id"

# Lets a task keep a file open per output folder instead of sorting its rows by folder.
OPEN_WRITERS = "spark.sql.maxConcurrentOutputFileWriters"


def batch_path(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/{BATCH_COL}={batch_id}"


def write_batch(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet",
                stamp: bool = False) -> None:
    """Write one micro-batch's rows to its own folder, replacing any earlier try."""
    if stamp:
        df = df.withColumn("written_at", F.current_timestamp())
    df.write.mode("overwrite").format(fmt).save(batch_path(path, batch_id))


def write_batch_split(df: DataFrame, path: str, batch_id: int, column: str) -> None:
    """``write_batch`` with a folder for each of the few values of ``column``.

    The rows are computed once and go to all folders in one pass, without being cached.
    """
    conf = df.sparkSession.conf
    before = conf.get(OPEN_WRITERS)
    conf.set(OPEN_WRITERS, "10")
    try:
        df.write.mode("overwrite").partitionBy(column).parquet(batch_path(path, batch_id))
    finally:
        conf.set(OPEN_WRITERS, before)


def read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """All rows written by ``write_batch`` to ``path``, without the batch column."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(f"{schema}, {BATCH_COL} bigint")
    return reader.parquet(path).drop(BATCH_COL)


def read_latest_per_key(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The newest row per key of a keyed history written batch by batch."""
    history = spark.read.parquet(path)
    value_cols = [c for c in history.columns if c not in (*keys, BATCH_COL)]
    latest = history.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.col(BATCH_COL)).alias("_row"))
    return latest.select(*keys, *[F.col("_row")[c].alias(c) for c in value_cols])


def read_latest_batch(spark: SparkSession, path: str) -> DataFrame:
    """The rows of the newest batch (a snapshot of a complete-mode result)."""
    snapshots = spark.read.parquet(path)
    newest = snapshots.agg(F.max(BATCH_COL)).first()[0]
    return snapshots.where(F.col(BATCH_COL) == newest).drop(BATCH_COL)


def to_batch_folders(stream: DataFrame, path: str, checkpoint: str,
                     output_mode: str = "append", stamp: bool = False,
                     transform: Callable[[DataFrame], DataFrame] | None = None
                     ) -> DataStreamWriter:
    """A writer sending each micro-batch (optionally transformed) to ``write_batch``."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch
        write_batch(out, path, batch_id, stamp=stamp)
    return (stream.writeStream.outputMode(output_mode)
            .option("checkpointLocation", checkpoint).foreachBatch(sink))


def to_parquet(stream: DataFrame, path: str, checkpoint: str,
               partition_by: Sequence[str] = ()) -> DataStreamWriter:
    """An append-mode Parquet file sink with exactly-once commits."""
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", path))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer


def to_console(stream: DataFrame, num_rows: int = 20, truncate: bool = False,
               output_mode: str = "append") -> DataStreamWriter:
    """Show the first rows of each micro-batch on standard output."""
    return (stream.writeStream.format("console").outputMode(output_mode)
            .option("numRows", str(num_rows)).option("truncate", str(truncate).lower()))


def write_text_per_group(df: DataFrame, path: str, group_col: str, line: F.Column) -> None:
    """Write ``line`` as text, one output folder per value of ``group_col``.

    Rows are first hash-partitioned by the group into as many partitions as
    the cluster runs tasks at once, so every folder is written by one task as
    one file and the folders are written in parallel.  The partition count is
    explicit because adaptive execution would otherwise merge a small result
    into one partition and write every folder from a single task.
    """
    tasks = df.sparkSession.sparkContext.defaultParallelism
    (df.select(F.col(group_col), line.alias("value")).repartition(tasks, group_col)
     .write.mode("overwrite").partitionBy(group_col).text(path))


def publish_view(df: DataFrame, path: str, view: str) -> DataFrame:
    """Write ``df`` to ``path`` and expose it as global temporary view ``view``.

    The view can be queried from any session of the application as
    ``global_temp.<view>``; publishing again replaces its content.
    """
    df.write.mode("overwrite").parquet(path)
    published = df.sparkSession.read.parquet(path)
    published.createOrReplaceGlobalTempView(view)
    return df.sparkSession.table(f"global_temp.{view}")
