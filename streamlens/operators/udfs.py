"""Adapters that run user-supplied Python functions on Spark.

These are the slow path, for logic the built-in column functions cannot
express.  Every adapter moves data to Python in Arrow batches (never one
row per call across the JVM boundary):

* ``map_column`` / ``filter_rows`` -- a per-value function or predicate,
  through a pandas UDF;
* ``flat_map_rows`` -- a function yielding zero or more rows per row,
  through ``mapInPandas``;
* ``fold_by_key`` -- an associative, commutative fold per key: each task
  folds its own rows per key first (map-side combine), so the shuffle carries
  at most one partial value per key and task, and a hot key never gathers its
  raw rows in one place.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StructType

from streamlens.session import ship_package


def _plain(value, integral: bool):
    """A pandas cell as the Python value a user function expects.

    Pandas would turn an integer column with nulls into floats, which hold only
    53 bits, so integers travel as text and become ``int`` again here.
    """
    if value is None or value is pd.NA or (isinstance(value, float) and math.isnan(value)):
        return None
    return int(value) if integral else value


def map_column(df: DataFrame, fn: Callable, input_col: str, output_col: str,
               return_type: DataType | str, vectorized: bool = False) -> DataFrame:
    """Add ``output_col = fn(input_col)``.

    ``fn`` maps one value (or, with ``vectorized``, a whole pandas Series);
    nulls are passed to ``fn`` as ``None``.
    """
    ship_package(df.sparkSession)
    if vectorized:
        udf = F.pandas_udf(fn, return_type)
    else:
        integral = isinstance(df.schema[input_col].dataType, IntegralType)

        def per_batch(values: pd.Series) -> pd.Series:
            return pd.Series([fn(_plain(v, integral)) for v in values.astype(object)], dtype=object)
        udf = F.pandas_udf(per_batch, return_type)
        if integral:
            return df.withColumn(output_col, udf(F.col(input_col).cast("string")))
    return df.withColumn(output_col, udf(F.col(input_col)))


def filter_rows(df: DataFrame, predicate: Callable, input_col: str) -> DataFrame:
    """Keep rows where ``predicate(input_col)`` is true."""
    flagged = map_column(df, lambda v: bool(predicate(v)), input_col, "_keep", "boolean")
    return flagged.where(F.col("_keep")).drop("_keep")


def flat_map_rows(df: DataFrame, fn: Callable[[dict], Iterable[dict]],
                  schema: StructType | str) -> DataFrame:
    """Replace each row by the rows ``fn(row)`` yields (row and results as dicts)."""
    ship_package(df.sparkSession)
    integral = {f.name for f in df.schema.fields if isinstance(f.dataType, IntegralType)}

    def per_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = ({k: _plain(v, k in integral) for k, v in row.items()}
                    for row in batch.astype(object).to_dict("records"))
            out = [produced for row in rows for produced in fn(row)]
            if out:
                yield pd.DataFrame({k: pd.Series([r.get(k) for r in out], dtype=object) for k in out[0]})

    return df.select(*[F.col(c).cast("string").alias(c) if c in integral else F.col(c)
                       for c in df.columns]).mapInPandas(per_batch, schema)


def fold_by_key(df: DataFrame, key: str, value: str, fn: Callable, value_type: str,
                output_col: str | None = None) -> DataFrame:
    """Fold ``value`` per ``key`` with an associative, commutative ``fn``.

    Nulls are skipped; a key whose values are all null is not returned.
    """
    ship_package(df.sparkSession)
    out_col = output_col or value
    schema = f"{key} {df.schema[key].dataType.simpleString()}, {out_col} {value_type}"
    # Pandas would turn integers beside nulls into floats: null values are left out
    # before, and integer keys travel as text.
    key_type = df.schema[key].dataType
    df = df.where(F.col(value).isNotNull())
    if isinstance(key_type, IntegralType):
        text_keys = df.withColumn(key, F.col(key).cast("string"))
        folded = fold_by_key(text_keys, key, value, fn, value_type, output_col)
        return folded.withColumn(key, F.col(key).cast(key_type))

    def fold_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc: dict = {}
        for batch in batches:
            batch = batch.dropna(subset=[value])
            for k, group in batch.groupby(key, dropna=False, sort=False):
                folded = reduce(fn, group[value].tolist())
                acc[k] = fn(acc[k], folded) if k in acc else folded
        if acc:
            yield pd.DataFrame({key: list(acc.keys()), value: list(acc.values())}, dtype=object)

    partial = df.select(key, F.col(value).alias(value)).mapInPandas(
        fold_partition, f"{key} {df.schema[key].dataType.simpleString()}, "
                        f"{value} {df.schema[value].dataType.simpleString()}")

    def fold_group(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({key: [group[key].iloc[0]],
                             out_col: [reduce(fn, group[value].tolist())]})

    return partial.groupBy(key).applyInPandas(fold_group, schema)

