"""Token-id files in patched frame-of-reference blocks.

Ids are cut into blocks of 256.  From each block its minimum is subtracted, and
the rest is packed with as many bits as most of its ids need (a percentile).  The
higher bits of the few ids that need more stand in an exception list.  A segment
holds many blocks together with the place where each block starts, so a range of
ids can be read without unpacking the rest.  Segments are rows of a Parquet
table, written and read by Spark in ascending document order.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamlens.llm import encoding
from streamlens.session import new_work_dir, ship_package

BLOCK = 256
PERCENTILE = 98
SEGMENT_IDS = 1 << 18


def pack_ids(ids: np.ndarray, percentile: float = PERCENTILE) -> bytes:
    """Pack unsigned 32-bit ids.

    Layout (little-endian): number of ids and of exceptions (4 bytes each); per
    block its minimum (4), its start in the packed area (4) and its bit width
    (1); per exception its place (4) and its higher bits (4); the packed blocks.
    """
    n = len(ids)
    blocks = -(-n // BLOCK)
    full = np.zeros(blocks * BLOCK, np.uint32)
    full[:n] = ids
    if n:
        full[n:] = ids[-1]
    full = full.reshape(blocks, BLOCK)
    low = full.min(axis=1) if blocks else np.zeros(0, np.uint32)
    rest = full - low[:, None]
    rank = min(BLOCK - 1, int(BLOCK * percentile / 100))
    usual = np.partition(rest, rank, axis=1)[:, rank] if blocks else np.zeros(0, np.uint32)
    width = np.frexp(usual.astype(np.float64))[1].astype(np.uint8)
    size = width.astype(np.int64) * (BLOCK // 8)
    starts = np.cumsum(size) - size
    high = rest.astype(np.uint64) >> width.astype(np.uint64)[:, None]
    place = np.flatnonzero(high)
    packed = np.zeros(int(size.sum()), np.uint8)
    for w in np.unique(width[width > 0]):
        rows = np.flatnonzero(width == w)
        bits = np.unpackbits(rest[rows].astype(">u4").view(np.uint8).reshape(-1, 4), axis=1)[:, 32 - w:]
        packed[starts[rows][:, None] + np.arange(size[rows[0]])] = np.packbits(
            bits.reshape(len(rows), -1), axis=1)
    return b"".join([np.array([n, len(place)], "<u4").tobytes(), low.astype("<u4").tobytes(),
                     starts.astype("<u4").tobytes(), width.tobytes(), place.astype("<u4").tobytes(),
                     high.ravel()[place].astype("<u4").tobytes(), packed.tobytes()])


def unpack_ids(data: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
    """The ids from ``start`` to ``stop``; only the blocks that hold them are unpacked."""
    n, exceptions = (int(x) for x in np.frombuffer(data, "<u4", 2))
    stop = n if stop is None else min(stop, n)
    if start >= stop:
        return np.zeros(0, np.uint32)
    blocks = -(-n // BLOCK)
    low, starts = np.frombuffer(data, "<u4", 2 * blocks, 8).reshape(2, blocks)
    width = np.frombuffer(data, np.uint8, blocks, 8 + 8 * blocks)
    at = 8 + 9 * blocks
    place, high = np.frombuffer(data, "<u4", 2 * exceptions, at).reshape(2, exceptions)
    packed = np.frombuffer(data, np.uint8, -1, at + 8 * exceptions)
    first, last = start // BLOCK, -(-stop // BLOCK)
    out = np.zeros((last - first, BLOCK), np.uint32)
    for w in np.unique(width[first:last]):
        rows = np.flatnonzero(width[first:last] == w)
        if w:
            raw = packed[starts[first + rows].astype(np.int64)[:, None] + np.arange(int(w) * BLOCK // 8)]
            bits = np.zeros((len(rows) * BLOCK, 32), np.uint8)
            bits[:, 32 - w:] = np.unpackbits(raw, axis=1).reshape(-1, w)
            out[rows] = np.packbits(bits, axis=1).view(">u4").reshape(len(rows), BLOCK)
    lo, hi = np.searchsorted(place, [first * BLOCK, last * BLOCK])
    where = place[lo:hi].astype(np.int64) - first * BLOCK
    flat = out.ravel()
    flat[where] |= (high[lo:hi].astype(np.uint64) << width[place[lo:hi] // BLOCK].astype(np.uint64)).astype(np.uint32)
    flat += np.repeat(low[first:last], BLOCK)
    return flat[start - first * BLOCK:stop - first * BLOCK]


def write_id_files(docs: DataFrame, path: str, vocabulary: str, *, doc_id: str = "doc_id", text: str = "text",
                   end_id: int = 2, percentile: float = PERCENTILE) -> None:
    """Encode every text, end it with ``end_id`` and write the segments to ``path``.

    ``vocabulary`` is the JSON of a byte-level tokenizer.  Documents are written in
    ascending order of their id, null ids first; repeated ids stay side by side.  A
    segment knows its part of the files and the number of ids before it in that part.
    Null and empty texts hold the end id alone, other columns are ignored and an
    empty table writes a table without rows.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    kind = dict(docs.select(F.col(doc_id)).dtypes)[doc_id]
    end = np.array([end_id], "<u4").tobytes()

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = encoding.shared_encoder(shared.value, True), TaskContext.get().partitionId()
        doc_ids, lengths, held, size, earlier = [], [], [], 0, 0

        def segment() -> pa.RecordBatch:
            data = pack_ids(np.frombuffer(b"".join(held), "<u4"), percentile)
            return pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "earlier": pa.array([earlier], pa.int64()),
                "n_ids": pa.array([size], pa.int64()),
                "doc_ids": pa.array([doc_ids], pa.list_(id_type)),
                "lengths": pa.array([lengths], pa.list_(pa.int64())), "data": pa.array([data], pa.binary())})

        for batch in batches:
            id_type, ids, at = batch.schema.field(0).type, batch.column(0).to_pylist(), 0
            for texts in encoding.batches_of(batch.column(1).to_pylist()):
                for encoded in encoder.encode(texts):
                    doc_ids.append(ids[at])
                    lengths.append(len(encoded) // 4 + 1)
                    held += (encoded, end)
                    size, at = size + lengths[-1], at + 1
                    if size >= SEGMENT_IDS:
                        yield segment()
                        doc_ids, lengths, held, size, earlier = [], [], [], 0, earlier + size
        if held:
            yield segment()

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(
        segments, f"part int, earlier bigint, n_ids bigint, doc_ids array<{kind}>, lengths array<bigint>, data binary"
    ).write.option("compression", "zstd").parquet(path)


def read_id_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the files: doc_id, start (ids of all documents before it), n_tokens, ids_crc32."""
    ship_package(spark)
    table = spark.read.parquet(path)
    kind = table.schema["doc_ids"].dataType.elementType.simpleString()

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, before, doc_ids, lengths, data = (c[row] for c in batch.columns)
                lengths = np.asarray(lengths.values)
                ends = np.cumsum(lengths)
                ids = unpack_ids(data.as_py()).astype("<u4", copy=False)
                crc = [zlib.crc32(ids[a:b]) for a, b in zip(ends - lengths, ends)]
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.values, pa.array(ends - lengths + before.as_py()), pa.array(lengths),
                     pa.array(crc, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    # One row per write task, so this table is small enough to broadcast at any size of the files.
    sizes = table.groupBy("part").agg(F.max(F.col("earlier") + F.col("n_ids")).alias("n"))
    parts = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    return table.join(F.broadcast(parts), "part").select(
        "part", (F.col("before") + F.col("earlier")).alias("before"), "doc_ids", "lengths", "data").mapInArrow(
        documents, f"doc_id {kind}, start bigint, n_tokens bigint, ids_crc32 bigint")


def run_id_files(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write every stored document's ids to files and describe them from what the files hold."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    path = new_work_dir(spark, "id_files")
    write_id_files(docs, path, encoding.read_vocabulary(encoding.tokenizer_file("byte_bpe_50k.json", tokenizers)))
    return read_id_files(spark, path)
