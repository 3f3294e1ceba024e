"""Passages that repeat across documents: exact runs of words, and paragraphs that are alike.

Exact copies are found wherever they stand, also inside longer lines or wrapped
over shorter ones.  Of all sequences of ``min_words`` words, those are kept whose hash is
the smallest among their neighbours.  The choice depends on the words alone, so
every run of ten words more holds a kept sequence, the same one in each copy.

Edited copies are found by MinHash banding of paragraphs, which are lines of some
length.  Their five-word shingles give a MinHash signature, cut into bands that are
tuned for recall: paragraphs with a Jaccard similarity of 0.8 share a band with a
chance of over 99 %.  Colliding paragraphs are compared exactly, and what is alike
forms groups, of which the first place stays and the others can be removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamlens.llm.components import connected_components
from streamlens.llm.shards import link_shards
from streamlens.session import materialize, ship_package

SHINGLE_WORDS = 5
SIMILARITY = 0.8
MIN_WORDS = 40
NEIGHBOURS = 11  # one of so many sequences is kept at least
BANDS, ROWS = 12, 4  # 1 - (1 - 0.8 ** 4) ** 12 = 0.998
BUCKET_SIZE = 20_000
_RANDOM = np.random.default_rng(7)
FACTORS = _RANDOM.integers(1, 1 << 63, BANDS * ROWS, np.uint64) | np.uint64(1)
OFFSETS = _RANDOM.integers(0, 1 << 63, BANDS * ROWS, np.uint64)
SEQUENCE_FACTOR = np.uint64(0x9E3779B97F4A7C15)
SPACE = np.isin(np.arange(256), list(b" \t\n\r\x0b\f"))


def sequence_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """64-bit hash of every sequence of ``size`` words, from the hashes of the words."""
    n = max(0, len(words) - size + 1)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total = total * SEQUENCE_FACTOR + words[i:i + n]
    return total


def kept_sequences(hashes: np.ndarray) -> np.ndarray:
    """Places of the hashes that are the smallest of some ``NEIGHBOURS`` in a row."""
    if not len(hashes):
        return np.zeros(0, np.int64)
    rows = np.lib.stride_tricks.sliding_window_view(hashes, min(NEIGHBOURS, len(hashes)))
    return np.unique(np.arange(len(rows)) + rows.argmin(axis=1))


def band_hashes(shingles: np.ndarray) -> list[int]:
    """One 64-bit hash per band of the MinHash signature."""
    lowest = (shingles.astype(np.uint64)[:, None] * FACTORS + OFFSETS >> np.uint64(32)).min(axis=0)
    return [xxhash.xxh64_intdigest(b.tobytes()) - (1 << 63) for b in lowest.reshape(BANDS, ROWS)]


def similar_groups(shingles: list[np.ndarray], inner: np.ndarray, similarity: float) -> np.ndarray:
    """For each paragraph the index of its group's first, groups being joined by pairs that are alike.

    One paragraph at a time is compared with all those outside its group, smallest
    groups first.  Once a single group is left, nothing can change any more, so a
    bucket full of copies of one passage takes few comparisons.
    """
    group = np.arange(len(shingles))
    sizes = np.array([len(s) for s in shingles])
    ends = np.cumsum(sizes)
    everything = np.concatenate(shingles)
    todo = set(range(len(shingles)))
    while todo and (group != group[0]).any():
        members = np.bincount(group, minlength=len(group))
        at = min(todo, key=lambda i: (members[group[i]], i))
        todo.discard(at)
        common = np.add.reduceat(np.isin(everything, shingles[at], kind="sort"), ends - sizes)
        alike = common >= similarity * (sizes + sizes[at] - common)
        if not inner[at]:
            alike &= inner
        joined = np.unique(group[np.append(np.flatnonzero(alike), at)])
        group[np.isin(group, joined)] = joined[0]
    return group


def cut_text(text: str, min_words: int, shingle_words: int) -> tuple[list[tuple], list[np.ndarray]]:
    """The paragraphs of a text, and its kept sequences as columns.

    A paragraph is (start, end, n_words, paragraph, shingles, bands).  The columns are start,
    end, first word, sequence, its place among the kept ones, and the paragraph that
    holds all of it, 0 where there is none.
    """
    data = text.encode().lower()
    codes = np.frombuffer(data, np.uint8)
    inside = np.concatenate([[False], ~SPACE[codes], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    begins, ends = edges[::2], edges[1::2]
    characters = np.concatenate([[0], np.cumsum(codes & 0xC0 != 0x80)])  # before each byte
    words = data.split()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    breaks = np.flatnonzero(codes == 10)
    lines = np.concatenate([[0], breaks + 1])
    first = np.append(np.searchsorted(begins, lines), len(words))
    names, paragraphs = np.zeros(len(lines), np.int64), []
    for i in np.flatnonzero(np.diff(first) >= max(1, min_words)).tolist():
        own = slice(first[i], first[i + 1])
        names[i] = xxhash.xxh64_intdigest(b" ".join(words[own])) - (1 << 63)
        shingles = np.unique((sequence_hashes(hashes[own], min(shingle_words, own.stop - own.start))
                              >> np.uint64(32)).astype(np.uint32))
        paragraphs.append((int(characters[lines[i]]), int(characters[breaks[i] if i < len(breaks) else len(data)]),
                           int(own.stop - own.start), int(names[i]), shingles.tobytes(), band_hashes(shingles)))
    sequences = sequence_hashes(hashes, min_words)
    at = kept_sequences(sequences)
    line, last = (np.searchsorted(first[:-1], at + n, "right") - 1 for n in (0, min_words - 1))
    return paragraphs, [characters[begins[at]], characters[ends[at + min_words - 1]], at, sequences[at].view(np.int64),
                        np.arange(len(at)), np.where(line == last, names[line], 0)]


def cut_passages(docs: DataFrame, doc_id: str, text: str, min_words: int, shingle_words: int) -> DataFrame:
    """Every paragraph, with shingles and bands, and every kept sequence, with its place in the row."""
    ship_package(docs.sparkSession)
    kind = dict(docs.select(F.col(doc_id)).dtypes)[doc_id]
    long, short = pa.int64(), pa.int32()
    types = {"start": short, "end": short, "n_words": short, "paragraph": long, "shingles": pa.binary(),
             "bands": pa.list_(long), "first_word": short, "sequence": long, "place": short}

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [cut_text(value.as_py() or "", min_words, shingle_words) for value in batch.column(2)]
            rows = [p for paragraphs, _ in found for p in paragraphs]
            columns = [np.concatenate(c) for c in zip(*(sequences for _, sequences in found))] or [[]] * 6
            for names, values, sizes in (
                    (["start", "end", "n_words", "paragraph", "shingles", "bands"], list(zip(*rows)) or [()] * 6,
                     [len(p) for p, _ in found]),
                    (["start", "end", "first_word", "sequence", "place", "paragraph"], columns,
                     [len(s[0]) for _, s in found])):
                given = {n: pa.array(v, types[n]) for n, v in zip(names, values)}
                owner = pa.array(np.repeat(np.arange(len(found)), np.array(sizes, np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(owner), batch.column(1).take(owner),
                     *[given[n] if n in given else pa.nulls(len(owner), t) for n, t in types.items()]],
                    names=["row", "doc_id", *types])

    return docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"),
                       F.col(text).cast("string").alias("text")).mapInArrow(
        cut, f"row bigint, doc_id {kind}, start int, end int, n_words int, paragraph bigint, shingles binary, "
             "bands array<bigint>, first_word int, sequence bigint, place int")


def shared_places(sequences: DataFrame) -> DataFrame:
    """The places of sequences that several documents hold, each with the one kept right before it.

    Most sequences occur once.  They are found from two narrow columns, so only the
    shared ones go through the steps after this.  ``previous`` is 0 where the
    sequence before isn't shared.
    """
    unnamed = F.bool_or(F.col("doc_id").isNull())
    shared = materialize(sequences.groupBy("sequence").agg(
        F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), unnamed.alias("unnamed")).filter(
        "low <> high OR (unnamed AND high IS NOT NULL)").select("sequence"), "shared_sequences")
    in_order = Window.partitionBy("row").orderBy("place")
    before = F.when(F.lag("place").over(in_order) == F.col("place") - 1, F.lag("sequence").over(in_order))
    return materialize(sequences.join(shared, "sequence").select(
        "row", "doc_id", "start", "end", "first_word", "sequence", "paragraph",
        F.coalesce(before, F.lit(0)).alias("previous")), "shared_places")


def exact_passages(sequences: DataFrame, min_words: int) -> DataFrame:
    """Runs of kept sequences that several documents hold, cut alike in all their places.

    A sequence continues a run where each of its places follows the same sequence
    and that one has no other places.  Sequences found only in copies of one paragraph
    are left to it.
    """
    def one(name: str) -> F.Column:
        return F.min(name) == F.max(name)

    places = shared_places(sequences)
    known = places.groupBy("sequence").agg(
        F.count("*").alias("n"), F.min(F.struct("doc_id", "start")).alias("first"),
        F.min("previous").alias("previous"), one("previous").alias("follows"),
        (one("paragraph") & (F.min("paragraph") != 0)).alias("within")).filter("NOT within")
    before = known.select(F.col("sequence").alias("previous"), F.col("n").alias("n_before"))
    known = known.join(before, "previous", "left").select(
        "sequence", "first", (F.col("follows") & F.col("n").eqNullSafe(F.col("n_before"))).alias("follows"))
    run = F.sum(F.when(F.col("follows"), 0).otherwise(1)).over(Window.partitionBy("row").orderBy("first_word"))
    return places.select("row", "doc_id", "start", "end", "first_word", "sequence").join(
        known, "sequence").withColumn("run", run).groupBy("row", "run").agg(
        F.first("doc_id").alias("doc_id"), F.min("start").alias("start"), F.max("end").alias("end"),
        (F.max("first_word") - F.min("first_word") + min_words).alias("n_words"),
        F.min_by("sequence", "first_word").alias("group_id"), F.min_by("first", "first_word").alias("first")).select(
        "doc_id", "start", "end", "n_words", "group_id",
        F.struct("doc_id", "start").eqNullSafe(F.col("first")).alias("stays"))


def repeated_passages(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS,
                      shingle_words: int = SHINGLE_WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """One row per passage that other documents hold too: doc_id, start, end, n_words, group_id and stays.

    Passages are paragraphs that are alike, and runs of equal words wherever they stand.
    Every run of ``min_words`` + 10 words is found, up to ten words short at either end;
    runs that lie only in copies of one paragraph give no row beside it.  So rows of one
    document may overlap.  Positions are code points, the end exclusive.  ``stays`` is true
    for the first place of each group, by document, then position; the others are the
    removals.  Documents without such a passage give no row.  Null and empty texts have
    no passages; rows that repeat a document count as that document, so they alone
    make no passage repeat.  Other columns are ignored, and an empty table gives an
    empty result.
    """
    passages = materialize(cut_passages(docs, doc_id, text, min_words, shingle_words), "passages")
    places = passages.filter("n_words is not null")
    distinct = places.groupBy("paragraph").agg(F.first("bands").alias("bands"))
    rows = distinct.select("paragraph", F.posexplode("bands").alias("band", "bucket"))
    collided = rows.groupBy("band", "bucket").agg(F.count("*").alias("n")).filter("n > 1").drop("n")
    rows = materialize(rows.join(collided, ["band", "bucket"]), "collisions")
    details = places.groupBy("paragraph").agg(F.first("shingles").alias("shingles"))
    links = link_shards(rows, ["band", "bucket"], "paragraph", lambda part: similar_groups(
        [np.frombuffer(s, np.uint32) for s in part["shingles"]], part["inner"], similarity), BUCKET_SIZE, details)
    groups = connected_components(links).withColumnRenamed("node", "paragraph")
    spots = places.groupBy("paragraph").agg(F.min(F.struct("doc_id", "start")).alias("first"),
                                            F.max("doc_id").alias("last"))
    spots = spots.join(groups, "paragraph", "left").withColumn("group_id", F.coalesce("component", "paragraph"))
    shared = spots.groupBy("group_id").agg(F.min("first").alias("first"), F.max("last").alias("last")).filter(
        ~F.col("first.doc_id").eqNullSafe(F.col("last")))
    named = spots.select("paragraph", "group_id").join(shared.select("group_id", "first"), "group_id")
    alike = places.join(named, "paragraph").select(
        "doc_id", "start", "end", "n_words", "group_id",
        F.struct("doc_id", "start").eqNullSafe(F.col("first")).alias("stays"))
    found = alike.unionByName(exact_passages(passages.filter("sequence is not null"), min_words))
    return found.withColumns({c: F.col(c).cast("long") for c in ("start", "end", "n_words")})


def run_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of the stored documents that repeat across documents."""
    return repeated_passages(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
