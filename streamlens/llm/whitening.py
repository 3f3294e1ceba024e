"""Whitening of embeddings: uncorrelated components of unit variance.

Entries are rounded down to 64ths and shifted, so that sums and products over all
vectors are whole numbers and the covariance comes out exact however the rows are
spread.  Its eigenvectors are first computed in single precision and then corrected
by the iteration of Ogita and Aishima, which needs only matrix products in higher
precision.  Where eigenvalues lie too close for a correction, the vectors of the
cluster are found by solving the small problem inside the space that they span.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.session import ship_package

SCALE, SHIFT = 64, 1_000_000
COMPONENTS = 32
ROUNDS = 12
# Partial sums are added up by this many tasks before the driver adds the rest.
ADDING_TASKS = 8
# Deviations from here on are beyond the range of a 64-bit integer.
LONGEST = 9.2e18


def grid(vectors: np.ndarray) -> np.ndarray:
    """Entries as shifted whole 64ths; numbers beyond 2^40 are held there, so that sums of a block fit."""
    return np.clip(np.floor(SCALE * vectors), -2.0**40, 2.0**40).astype(np.int64) + SHIFT


def exact_gram(rows: np.ndarray) -> np.ndarray:
    """``rows.T @ rows`` of whole numbers as Python integers, without rounding.

    Floats multiply exactly while every sum stays below 2^53; larger blocks are halved.
    """
    top = int(np.abs(rows).max(initial=0))
    if top * top * len(rows) < 1 << 53:
        as_floats = rows.astype(np.float64)
        return (as_floats.T @ as_floats).astype(np.int64).astype(object)
    if len(rows) > 1:
        half = len(rows) // 2
        return exact_gram(rows[:half]) + exact_gram(rows[half:])
    return np.outer(rows[0].astype(object), rows[0].astype(object))


def read_vectors(batch: pa.RecordBatch, column: int, length: int) -> np.ndarray:
    """The vectors of a batch in which all have ``length`` entries."""
    return batch.column(column).flatten().to_numpy(zero_copy_only=False).reshape(-1, length)


def add_up(vectors: DataFrame, length: int, measure: Callable[[np.ndarray], np.ndarray]):
    """The sum of ``measure(block)`` over all blocks of vectors, or None without any.

    Partial sums have a fixed size.  Each task sends one, and a few tasks add them
    before they reach the driver.
    """
    def measure_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = measure(read_vectors(batch, 0, length))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(total)], pa.binary())], names=["sums"])

    def add_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [pickle.loads(value.as_py()) for batch in batches for value in batch.column(0)]
        if parts:
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(sum(parts))], pa.binary())], names=["sums"])

    partial = vectors.select("vector").mapInArrow(measure_blocks, "sums binary")
    parts = partial.repartition(ADDING_TASKS).mapInArrow(add_parts, "sums binary").collect()
    return sum(pickle.loads(row["sums"]) for row in parts) if parts else None


def covariance(n: int, sums: np.ndarray, gram: np.ndarray) -> np.ndarray:
    """Covariance, rounded once, of whole numbers with these sums and products."""
    exact = n * gram - np.outer(sums, sums)
    square = n * n
    whole = exact // square
    return whole.astype(np.longdouble) + (exact - whole * square).astype(np.longdouble) / np.longdouble(square)


def clusters(values: np.ndarray, gap: float) -> list[slice]:
    """Runs of two or more sorted values whose neighbours lie within ``gap``."""
    breaks = np.flatnonzero(np.abs(np.diff(values)) > gap) + 1
    edges = [0, *breaks.tolist(), len(values)]
    return [slice(a, b) for a, b in zip(edges, edges[1:]) if b - a > 1]


def refine(matrix: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """One correction of approximate eigenvectors: better vectors, their values, and the
    distance below which two values can't be told apart yet."""
    identity = np.eye(len(matrix), dtype=matrix.dtype)
    loss = identity - vectors.T @ vectors
    turned = vectors.T @ matrix @ vectors
    values = np.diag(turned) / (1 - np.diag(loss))
    gap = 2 * (np.linalg.norm((turned - np.diag(values)).astype(np.float64))
               + float(np.abs(values).max(initial=0)) * np.linalg.norm(loss.astype(np.float64)))
    apart = values[None, :] - values[:, None]
    near = np.abs(apart) <= gap
    # The first part mends lengths and right angles, the second turns the vectors.  Rounding
    # can't mix them, as the second is antisymmetric.
    turn = np.where(near, 0, (turned + turned.T + (values[None, :] + values[:, None]) * loss) / np.where(near, 1, 2 * apart))
    return vectors + vectors @ (loss / 2 + turn), values, gap


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of a symmetric matrix.

    ``matrix`` holds extended-precision numbers; single-precision vectors are the start.
    """
    size = float(np.abs(matrix).max(initial=0))
    if not size:
        return np.zeros(len(matrix)), np.eye(len(matrix))
    matrix = matrix / np.longdouble(size)
    vectors = np.linalg.eigh(matrix.astype(np.float32))[1][:, ::-1].astype(np.longdouble)
    for _ in range(ROUNDS):
        vectors, values, gap = refine(matrix, vectors)
        order = np.argsort(-values, kind="stable")
        vectors, values = vectors[:, order], values[order]
        for run in clusters(values, gap):
            # Inside the span of a cluster, its mean value is taken off, so the small
            # differences between its values get all the digits.
            span = np.linalg.qr(vectors[:, run].astype(np.float64))[0].astype(np.longdouble)
            span += span @ (np.eye(span.shape[1]) - span.T @ span) / 2
            inner = span.T @ (matrix @ span - values[run].mean() * span)
            vectors[:, run] = span @ np.linalg.eigh(inner.astype(np.float64))[1][:, ::-1].astype(np.longdouble)
        if gap < 1e-17 * len(matrix):
            break
    vectors += vectors @ (np.eye(len(matrix)) - vectors.T @ vectors) / 2
    values = np.einsum("ij,ij->j", vectors, matrix @ vectors) / np.einsum("ij,ij->j", vectors, vectors)
    order = np.argsort(-values, kind="stable")
    return (np.maximum(values[order], 0) * size).astype(np.float64), vectors[:, order].astype(np.float64)


def usable_vectors(table: DataFrame, vec_id: str, embedding: str) -> tuple[DataFrame, int]:
    """(vec_id, vector) of the rows that can be used, and their common length."""
    rows = table.select(F.col(vec_id).alias("vec_id"), F.col(embedding).cast("array<double>").alias("vector")).where(
        F.size("vector") > 0).where(~F.exists("vector", lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf"))))
    lengths = rows.groupBy(F.size("vector").alias("length")).agg(F.count("*").alias("n"))
    common = lengths.orderBy(F.desc("n"), F.desc("length")).first()
    length = common["length"] if common else 0
    return rows.where(F.size("vector") == length), length


def whiten(table: DataFrame, *, vec_id: str = "vec_id", embedding: str = "embedding",
           components: int = COMPONENTS) -> DataFrame:
    """One row per vector and component: vec_id, component, n, deviation, whitened, explained, identity_error.

    ``component`` counts from 1 by falling variance, ``explained`` is its share of the
    variance, ``deviation`` the squared distance to the mean (times n squared, exact;
    null beyond the range of a long), and ``identity_error`` how far the covariance of
    all whitened values is from the identity at most.  Null and empty vectors and those
    with a null or non-finite entry are left out, as are vectors of another length than
    most have (of equally common lengths the longer counts).  Components without
    variance have null ``whitened`` values.  Repeated rows count each time, null ids
    stay, other columns are ignored, and without vectors the result is empty.
    """
    ship_package(table.sparkSession)
    rows, length = usable_vectors(table, vec_id, embedding)
    kept = min(length, components)
    totals = add_up(rows, length, lambda block: np.append(grid(block).sum(axis=0).astype(object), len(block)))
    n, sums = (int(totals[-1]), totals[:-1]) if totals is not None else (1, np.zeros(length, object))
    middle = np.array([int(s) // n for s in sums], np.int64)
    rest = np.array([int(s) - int(m) * n for s, m in zip(sums, middle)], object)

    gram = add_up(rows, length, lambda block: exact_gram(grid(block) - middle))
    spread = covariance(n, rest, gram) if gram is not None else np.zeros((length, length), np.longdouble)
    values, vectors = eigenvectors(spread)
    # Below this the variance is rounding noise of the largest one.
    varied = values[:kept] > values.max(initial=0) * 1e-15
    to_white = vectors[:, :kept] / np.sqrt(np.where(varied, values[:kept], np.inf))
    offset = (rest / n).astype(np.float64)

    def white(block: np.ndarray) -> np.ndarray:
        return (grid(block) - middle - offset) @ to_white

    def white_sums(block: np.ndarray) -> np.ndarray:
        values = np.column_stack([white(block), np.ones(len(block))])
        return values.T @ values

    checked = add_up(rows, length, white_sums)
    error = 0.0
    if checked is not None and varied.any():
        means = checked[-1, :-1] / n
        found = checked[:-1, :-1] / n - np.outer(means, means)
        error = float(np.abs(found - np.eye(kept))[np.ix_(varied, varied)].max())
    explained = [float(v) if ok else 0.0 for v, ok in zip(values[:kept] / max(values.sum(), 1e-300), varied)]
    kind = dict(rows.dtypes)["vec_id"]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = read_vectors(batch, 1, length)
            from_middle = grid(block) - middle
            estimate = ((n * (from_middle - offset)) ** 2).sum(axis=1)
            far = ~(estimate < LONGEST)
            exact = n * np.where(far[:, None], 0, from_middle) - rest.astype(np.int64)
            deviation = pa.array(np.where(far, 0, (exact * exact).sum(axis=1)), pa.int64(), mask=far)
            projected = white(block)
            absent = np.broadcast_to(~varied, projected.shape).ravel()
            flat = pa.array(projected.ravel(), pa.float64(), mask=absent)
            starts = pa.array(np.arange(len(block) + 1) * kept, pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column(0), deviation, pa.ListArray.from_arrays(starts, flat)],
                                             names=["vec_id", "deviation", "whitened"])

    projected = rows.mapInArrow(project, f"vec_id {kind}, deviation bigint, whitened array<double>")
    return projected.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(n).cast("bigint").alias("n"), "deviation", "whitened",
        F.get(F.array(*map(F.lit, explained)).cast("array<double>"), F.col("place")).alias("explained"),
        F.lit(error).alias("identity_error"))


def run_whitening(spark: SparkSession, folder: str) -> DataFrame:
    """The first 32 whitened components of every stored embedding."""
    return whiten(spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding"))
