"""Near-duplicate documents by SimHash fingerprints and BK-trees.

Fingerprints are linked when they differ in a few bits, and documents joined by a
chain of links are one group.  Fingerprints are sharded first: their 64 bits are
cut into ``max_bits + 2`` blocks, and two fingerprints within the distance are
equal in at least two of the blocks, so they meet in a shard for those two.  Each
shard is a BK-tree, in which a node's children are keyed by their distance to it,
and a search follows only the edges within ``max_bits`` of its own distance.
A shard with very many fingerprints is cut into several trees, each visited by
all of the shard's fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.llm.components import connected_components
from streamlens.llm.shards import link_shards
from streamlens.session import materialize, ship_package

SHINGLE_WORDS = 3
MAX_BITS = 3
TREE_SIZE = 20_000
SEED = 42


def fingerprint(text: bytes | None, words_per_shingle: int = SHINGLE_WORDS) -> int:
    """SimHash of UTF-8 text as a signed 64-bit integer; 0 without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    k = min(words_per_shingle, len(words))
    digest, total, n = xxhash.xxh64_digest, np.zeros(64, np.int64), len(words) - k + 1
    starts, ends = (ends - sizes)[:n].tolist(), ends[k - 1:].tolist()
    for at in range(0, n, 100_000):
        hashes = b"".join([digest(joined[s:e], SEED) for s, e in zip(starts[at:at + 100_000], ends[at:at + 100_000])])
        total += np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * total > n).view(">i8")[0])


def fingerprints(docs: DataFrame, doc_id: str, text: str, words_per_shingle: int) -> DataFrame:
    """(doc_id, fingerprint) of every row."""
    ship_package(docs.sparkSession)
    kind = dict(docs.select(F.col(doc_id)).dtypes)[doc_id]

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [fingerprint(t.as_py(), words_per_shingle) for t in batch.column(1).cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks, pa.int64())],
                                             names=["doc_id", "fingerprint"])

    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text")).mapInArrow(
        mark, f"doc_id {kind}, fingerprint bigint")


def tree_groups(points: np.ndarray, inner: np.ndarray, radius: int) -> np.ndarray:
    """For every point the index of its group's first point, joined by links to ``inner`` points.

    ``inner`` marks the points that the BK-tree holds.  The tree grows as it is
    searched: a node's subtree is split by distance to it, and the searches that
    reach it go on along the edges that can hold a neighbour.
    """
    group = np.arange(len(points))
    todo = [(np.flatnonzero(inner), group.copy())]
    while todo:
        nodes, searches = todo.pop()
        root, rest = nodes[0], nodes[1:]
        distance = np.bitwise_count(points[searches] ^ points[root])
        groups = np.unique(group[searches[distance <= radius]])
        if len(groups) > 1:
            group[np.isin(group, groups)] = groups[0]
        if len(rest):
            edges = np.bitwise_count(points[rest] ^ points[root])
            for edge in np.unique(edges):
                near = searches[np.abs(distance.astype(np.int16) - np.int16(edge)) <= radius]
                if len(near):
                    todo.append((rest[edges == edge], near))
    return group


def fingerprint_links(marks: DataFrame, max_bits: int = MAX_BITS, tree_size: int = TREE_SIZE) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``max_bits`` of each other.

    Each shard gives at most one link per fingerprint and tree, not all pairs.
    """
    blocks = max_bits + 2
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [sum(1 << b for b in range(edges[i], edges[i + 1])) for i in range(blocks)]
    pairs = [masks[i] | masks[j] for i, j in combinations(range(blocks), 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in pairs]
    rows = marks.select("fingerprint").distinct().select("fingerprint", F.posexplode(F.array(
        *[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in signed])).alias("mask", "shard"))
    return link_shards(rows, ["mask", "shard"], "fingerprint", lambda part: tree_groups(
        part["fingerprint"].astype(np.int64).view(np.uint64), part["inner"], max_bits), tree_size)


def group_documents(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
                    words_per_shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per input row: doc_id, fingerprint and component_id, the smallest id of its group.

    A text is ASCII-lower-cased and cut at ASCII white space; a fingerprint bit is
    set where over half of the shingle hashes have it.  Null and empty texts have
    fingerprint 0 and group like any other; repeated rows fall into one group; null
    ids never name a group unless it holds no other.  Other columns are ignored and
    an empty table gives an empty result.
    """
    marks = materialize(fingerprints(docs, doc_id, text, words_per_shingle), "fingerprints")
    groups = connected_components(fingerprint_links(marks, max_bits)).withColumnRenamed("node", "fingerprint")
    distinct = marks.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).join(
        groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    named = distinct.groupBy("component").agg(F.min("first").alias("component_id"))
    names = distinct.select("fingerprint", "component").join(named, "component").drop("component")
    return marks.join(names, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
                         words_per_shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of one document of each group, the one with the smallest id.

    Rows that repeat an id count as one document and stay together; rows without
    an id can't be told apart and stay.
    """
    groups = group_documents(docs, doc_id=doc_id, text=text, words_per_shingle=words_per_shingle, max_bits=max_bits)
    copies = groups.filter("doc_id <> component_id").select(F.col("doc_id").alias("_copy_id")).distinct()
    return docs.join(copies, docs[doc_id] == F.col("_copy_id"), "left_anti")


def run_simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all stored documents, with fingerprints in hexadecimal."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return group_documents(docs).withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
