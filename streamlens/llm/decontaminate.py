"""Benchmark passages in training documents, found by rare word sequences and scored by local alignment.

The three-word sequences of a test item are its seeds.  A first pass counts them in all
documents.  The most frequent ones of each item are left out, but only as many as a copy
with the least accepted score can do without, however its words were replaced or left out.
A second pass finds where the rare ones occur and takes the words around, as many as the
item has.  The score can't exceed the share of the item's words that stand there in any
order, so passages around a common phrase are passed over without an alignment.  The
others are aligned with the item word by word (Smith-Waterman), which tolerates changed,
added and missing words.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache, reduce

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.session import ship_package

SEED_WORDS = 3
MIN_SCORE = 0.6          # alignment score over the item's number of words
GAP = MISMATCH = -0.5    # a matching word counts 1
BLOCK_CHARACTERS = 5_000_000  # of test items compared in one pass over the documents
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def align(passage: list[bytes], item: list[bytes]) -> tuple[float, int, int]:
    """Best local alignment: its score over the item's length, and its first word and end in the passage."""
    best = (0.0, 0, 0)
    above = [(0.0, 0)] * (len(item) + 1)
    for i, word in enumerate(passage):
        row = [(0.0, i + 1)]
        for j, other in enumerate(item):
            score, begin = above[j]
            score += 1.0 if word == other else MISMATCH
            if above[j + 1][0] + GAP > score:
                score, begin = above[j + 1][0] + GAP, above[j + 1][1]
            if row[j][0] + GAP > score:
                score, begin = row[j][0] + GAP, row[j][1]
            row.append((score, begin) if score > 0 else (0.0, i + 1))
            if score > best[0]:
                best = (score, begin, i + 1)
        above = [(0.0, i + 1), *row[1:]]
    return best[0] / len(item), best[1], best[2]


def spare_seeds(size: int, min_score: float) -> int:
    """How many seeds of an item of ``size`` words can be left out without losing a copy.

    A replaced or missing word costs its own match and a penalty, and breaks the seeds
    it stands in.  A copy with as many of them as ``min_score`` allows keeps the other
    seeds; all of these but one are spare.
    """
    edits = int((1 - min_score) * size / (1 - MISMATCH) + 1e-9)
    return max(0, size - SEED_WORDS + 1 - SEED_WORDS * edits - 1)


class SeedIndex:
    """Places of the word sequences of test items; given their ``frequency``, without the most frequent spare ones."""

    def __init__(self, items: list[tuple[int, list[bytes]]], frequency: dict[tuple[bytes, ...], int] | None = None,
                 min_score: float = MIN_SCORE):
        self.items = items
        self.bags = [Counter(words) for _, words in items]
        self.places: dict[tuple[bytes, ...], list[tuple[int, int]]] = defaultdict(list)
        for n, (_, words) in enumerate(items):
            seeds = [(tuple(words[i:i + SEED_WORDS]), i) for i in range(len(words) - SEED_WORDS + 1)]
            if frequency is not None:
                seeds.sort(key=lambda seed: frequency.get(seed[0], 0))
                seeds = seeds[:len(seeds) - spare_seeds(len(words), min_score)]
            for seed, i in seeds:
                self.places[seed].append((n, i))
        self.pairs = {seed[:2] for seed in self.places}

    def hits(self, words: list[bytes]) -> Iterator[tuple[int, tuple[bytes, ...]]]:
        """Positions in a text where a seed stands, and the seed."""
        for p in [p for p, pair in enumerate(zip(words, words[1:])) if pair in self.pairs]:
            seed = tuple(words[p:p + SEED_WORDS])
            if seed in self.places:
                yield p, seed

    def copies(self, words: list[bytes], min_score: float) -> Iterator[tuple[int, float, int, int]]:
        """(item_id, score, first word, end) of the passages of a text that are like an item."""
        near: dict[int, list] = defaultdict(list)
        for p, seed in self.hits(words):
            for n, i in self.places[seed]:
                size = len(self.items[n][1])
                slack = size // 4 + 1
                begin, end = max(0, p - i - slack), min(len(words), p - i + size + slack)
                if near[n] and begin <= near[n][-1][0] + 2 * slack:
                    near[n][-1][1] = max(end, near[n][-1][1])
                else:
                    near[n].append([begin, end])
        for n, windows in near.items():
            item_id, item = self.items[n]
            found = []
            for begin, end in windows:
                passage = words[begin:end]
                if (self.bags[n] & Counter(passage)).total() / len(item) >= min_score:
                    score, first, last = align(passage, item)
                    if score >= min_score:
                        found.append((score, begin + first, begin + last))
            # Windows overlap, so one passage can be met twice; its best alignment stays.
            taken: list[tuple[int, int]] = []
            for score, first, last in sorted(found, key=lambda x: (-x[0], x[1])):
                if all(last <= a or first >= b for a, b in taken):
                    taken.append((first, last))
                    yield item_id, score, first, last


@lru_cache(maxsize=1)
def shared_index(shared: Broadcast) -> SeedIndex:
    """The index of broadcast items, built once per Python worker."""
    return SeedIndex(*shared.value)


def count_seeds(texts: DataFrame, items: list[tuple[int, list[bytes]]]) -> dict[tuple[bytes, ...], int]:
    """How often the word sequences of the items stand in all texts; those that never do are left out."""
    shared = texts.sparkSession.sparkContext.broadcast((items,))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, seen = shared_index(shared), Counter()
        for batch in batches:
            for value in batch.column("text").cast(pa.binary()):
                seen.update(seed for _, seed in index.hits(WORD.findall((value.as_py() or b"").lower())))
        yield pa.RecordBatch.from_arrays([pa.array([b" ".join(s) for s in seen], pa.binary()),
                                          pa.array(seen.values(), pa.int64())], names=["seed", "n"])

    # At most one row per seed of the items, whose size is bounded by the block.
    counts = texts.select("text").mapInArrow(count, "seed binary, n bigint").groupBy("seed").agg(F.sum("n").alias("n"))
    return {tuple(bytes(r["seed"]).split(b" ")): r["n"] for r in counts.collect()}


def find_copies(docs: DataFrame, doc_id: str, text: str, items: list[tuple[int, list[bytes]]],
                min_score: float) -> DataFrame:
    """(doc_id, item_id, score, first_word, end_word) of every passage that is like one of the (item_id, words)."""
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    kind = dict(texts.dtypes)["doc_id"]
    shared = docs.sparkSession.sparkContext.broadcast((items, count_seeds(texts, items), min_score))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared_index(shared)
        for batch in batches:
            rows = [(key, *copy) for key, value in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()))
                    for copy in index.copies(WORD.findall((value.as_py() or b"").lower()), min_score)]
            types = [batch.schema.field(0).type, pa.int64(), pa.float64(), pa.int64(), pa.int64()]
            columns = list(zip(*rows)) or [()] * len(types)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             names=["doc_id", "item_id", "score", "first_word", "end_word"])

    return texts.mapInArrow(find, f"doc_id {kind}, item_id bigint, score double, first_word bigint, end_word bigint")


def find_leaks(docs: DataFrame, benchmark: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
               item_id: str = "item_id", item_text: str = "text", min_score: float = MIN_SCORE,
               block_characters: int = BLOCK_CHARACTERS) -> DataFrame:
    """One row per passage of a document that copies a test item: doc_id, item_id, score, first_word and end_word.

    Words are counted from 0, the end exclusive.  Clean documents give no row.  A
    benchmark larger than ``block_characters`` is compared in blocks of that size, two
    passes over the documents each.  Items of fewer than three words have no seed and
    match nothing; copies with words added between all others can be missed; null texts are empty; repeated rows each give their rows; other
    columns are ignored, and an empty table on either side gives an empty result.
    """
    ship_package(docs.sparkSession)
    items = benchmark.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text")).filter("text is not null")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = size // block_characters + 1
    found = [_block_leaks(docs, items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b),
                          doc_id, text, min_score) for b in range(blocks)]
    return reduce(DataFrame.unionByName, found)


def _block_leaks(docs: DataFrame, items: DataFrame, doc_id: str, text: str, min_score: float) -> DataFrame:
    rows = items.orderBy("item_id", "text").collect()
    words = [(r["item_id"], WORD.findall(r["text"].encode().lower())) for r in rows]
    return find_copies(docs, doc_id, text, words, min_score)


def drop_leaks(docs: DataFrame, benchmark: DataFrame, *, doc_id: str = "doc_id", **options) -> DataFrame:
    """The rows of documents that hold no test item, with their own columns; rows without an id stay."""
    leaks = find_leaks(docs, benchmark, doc_id=doc_id, **options).select(F.col("doc_id").alias("_leak_id")).distinct()
    return docs.join(leaks, docs[doc_id] == F.col("_leak_id"), "left_anti")


def run_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in all stored documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return find_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
