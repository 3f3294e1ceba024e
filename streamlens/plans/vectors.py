"""Element-wise sums of embedding vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.sources.tables import read_table

DIMENSIONS = 64


def vector_sum(embeddings: DataFrame, initial: list[float] | None = None,
               dimensions: int = DIMENSIONS) -> DataFrame:
    """Element-wise sum of all vectors of length ``dimensions``, added onto ``initial``.

    The initial vector (by default ``1, 2, ..., dimensions``) is added exactly
    once, as its own rows, however the input is split.  Null vectors and
    vectors of another length are skipped; a null element counts as 0.
    Element sums are partial aggregates, so each task adds its own vectors
    before the shuffle of at most ``dimensions`` rows per task.
    """
    initial = initial if initial is not None else [float(i) for i in range(1, dimensions + 1)]
    kept = embeddings.where(F.size("embedding") == dimensions)
    elements = kept.select(F.posexplode("embedding").alias("_i", "_v")).select(
        (F.col("_i") + 1).cast("int").alias("pos"),
        F.coalesce(F.col("_v").cast("double"), F.lit(0.0)).alias("total"))
    start = embeddings.sparkSession.createDataFrame(
        [(i + 1, float(v)) for i, v in enumerate(initial)], "pos int, total double")
    return (start.unionByName(elements).groupBy("pos")
            .agg(F.sum("total").alias("total")))


def run_vector_sum(spark: SparkSession, folder: str) -> DataFrame:
    return vector_sum(read_table(spark, folder, "embeddings"))


VECTOR_SUM_SQL = """
WITH e AS (
  SELECT CAST(p AS INTEGER) AS pos, coalesce(CAST(embedding[p] AS DOUBLE), 0) AS v
  FROM embeddings, range(1, 65) r(p) WHERE len(embedding) = 64
)
SELECT CAST(p AS INTEGER) AS pos, p + coalesce((SELECT sum(v) FROM e WHERE e.pos = p), 0) AS total
FROM range(1, 65) r(p)
"""
