"""Best-fit packing of token sequences by a configuration linear program.

Only the histogram of piece lengths matters for a packing, and it has at most as
many entries as a sequence has places, however large the corpus.  A configuration
is a set of lengths that fits into one sequence.  The linear program "cover every
length with as few configurations as possible" is solved by multiplicative
weights: a knapsack dynamic program finds the configurations that are worth most
at the current weights, they take a share of what is not yet covered, and lengths
that lag behind gain weight.  The fractional counts are then rounded down and the
pieces left over go to the sequence they fit best.  An approximate solution can use up
the short pieces too early, so several shares of it are rounded and the one that ends
with the fewest sequences is kept; it never needs more than best fit alone.

The solution is a table of slots per length, whose size depends on the number of
lengths and not on the number of pieces.  Spark numbers the pieces of
each length, and a piece's number leads to its slot.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamlens.llm import encoding
from streamlens.session import materialize, ship_package

CAPACITY = 2048
ROUNDS = 12
SHARES = (1, 0.5, 0.25, 0.1, 0)  # of the linear program's solution, tried in this order


def price_configurations(value: np.ndarray, lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Unbounded knapsack: the best value for every capacity, and the last length taken for it (0: none)."""
    best, last = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    worth = value[lengths]
    for c in range(int(lengths[0]), capacity + 1):
        k = int(np.searchsorted(lengths, c, "right"))
        options = best[c - lengths[:k]] + worth[:k]
        i = int(options.argmax())
        best[c], last[c] = options[i], lengths[i]
    return best, last


def solve_configurations(counts: np.ndarray, capacity: int, rounds: int = ROUNDS) -> dict[tuple[int, ...], float]:
    """Fractional number of uses per configuration; ``counts[l]`` pieces have length l."""
    lengths = np.flatnonzero(counts)
    value = np.arange(capacity + 1) / capacity
    left = counts.astype(float)
    used: dict[tuple[int, ...], float] = {}
    for _ in range(rounds):
        open_lengths = lengths[left[lengths] > 1e-3 * counts[lengths]]
        if not len(open_lengths):
            break
        best, last = price_configurations(value, open_lengths, capacity)
        for length in open_lengths[::-1]:
            if value[length] + best[capacity - length] < 0.999 * best[capacity] or left[length] <= 0:
                continue
            parts, room = [int(length)], capacity - int(length)
            while last[room]:
                parts.append(int(last[room]))
                room -= parts[-1]
            need = Counter(parts)
            uses = 0.7 * min(left[x] / n for x, n in need.items())
            if uses > 0:
                config = tuple(sorted(parts, reverse=True))
                used[config] = used.get(config, 0.0) + uses
                for x, n in need.items():
                    left[x] -= uses * n
        lag = left[lengths] / counts[lengths]
        value[lengths] *= np.exp(0.05 * (lag - lag.mean()))
    return used


def fit_rest(left: np.ndarray, ranks: np.ndarray, sequence: int, capacity: int) -> tuple[list[tuple], int]:
    """Best fit for all pieces in ``left``, longest first, in runs instead of one by one.

    Sequences with equal room form runs.  Pieces of one length fill the run with the
    least room that suffices, as many side by side as it takes, which is where best fit
    would put them.  A run's room at least halves with each filling, and a length splits
    few runs, so the number of slots depends on the number of lengths alone.  Returns the
    slots and the number of sequences; ``ranks`` moves on.
    """
    slots: list[tuple] = []
    runs: dict[int, list[tuple[int, int]]] = {}  # room: (first sequence, sequences)
    rooms: list[int] = []  # its keys in order

    def add(room: int, first: int, size: int) -> None:
        if room and size:
            if room not in runs:
                insort(rooms, room)
                runs[room] = []
            runs[room].append((first, size))

    for x in map(int, np.flatnonzero(left)[::-1]):
        n = int(left[x])
        while n:
            at = bisect_left(rooms, x)
            if at < len(rooms):
                room = rooms[at]
                first, size = runs[room].pop()
                if not runs[room]:
                    del runs[room], rooms[at]
            else:
                room, first, size = capacity, sequence, -(-n // (capacity // x))
                sequence += size
            side = min(room // x, n)
            filled = min(size, n // side)
            slots.append((x, ranks[x], side, first, capacity - room))
            ranks[x] += side * filled
            n -= side * filled
            add(room - side * x, first, filled)
            add(room, first + filled, size - filled)
    return slots, sequence


def round_solution(used: dict[tuple[int, ...], float], counts: np.ndarray, capacity: int,
                   share: float) -> tuple[list[tuple], int]:
    """Slots and number of sequences if ``share`` of every configuration's uses, rounded down, is taken."""
    left, ranks = counts.copy(), np.zeros(capacity + 1, np.int64)
    slots, sequence = [], 0
    for config, uses in used.items():
        copies = int(share * uses)
        if not copies:
            continue
        offset = 0
        for x, n in Counter(config).items():
            slots.append((x, ranks[x], n, sequence, offset))
            offset += n * x
            ranks[x] += copies * n
            left[x] -= copies * n
        sequence += copies
    rest, sequence = fit_rest(left, ranks, sequence, capacity)
    return slots + rest, sequence


def lay_out(counts: np.ndarray, capacity: int, rounds: int = ROUNDS) -> np.ndarray:
    """Slots for all pieces: rows of (length, first rank, pieces per sequence, first sequence, first offset).

    Pieces of a length are ranked from 0; those from ``first rank`` on fill
    ``pieces per sequence`` places side by side in each of consecutive sequences.
    """
    used = solve_configurations(counts, capacity, rounds)
    slots, _ = min((round_solution(used, counts, capacity, share) for share in SHARES), key=lambda found: found[1])
    return np.array(slots, np.int64).reshape(-1, 5)


def cut_pieces(docs: DataFrame, vocabulary: str, *, doc_id: str = "doc_id", text: str = "text",
               end_id: int = 0, capacity: int = CAPACITY, keep_ids: bool = False) -> DataFrame:
    """Encode every text, end it with ``end_id`` and cut it into pieces of at most ``capacity`` ids.

    ``vocabulary`` is the JSON of a tokenizer that drops white space.  Returns
    doc_id, piece, start, length, ids_crc32, ``task`` and ``rank`` (the piece's
    number among those of its length in its task), and with ``keep_ids`` the ids
    as little-endian 32-bit integers.  Null and empty texts give one piece with the
    end id alone.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    kind = dict(docs.select(F.col(doc_id)).dtypes)[doc_id]
    end = np.array([end_id], "<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = encoding.shared_encoder(shared.value, False), TaskContext.get().partitionId()
        seen = [0] * (capacity + 1)
        for batch in batches:
            ids, at = batch.column(0).to_pylist(), 0
            for texts in encoding.batches_of(batch.column(1).to_pylist()):
                rows = []
                for encoded in encoder.encode(texts):
                    encoded += end
                    for n, start in enumerate(range(0, len(encoded), 4 * capacity)):
                        part = encoded[start:start + 4 * capacity]
                        length = len(part) // 4
                        rows.append((ids[at], n, start // 4, length, zlib.crc32(part), task, seen[length],
                                     part if keep_ids else None))
                        seen[length] += 1
                    at += 1
                columns = list(zip(*rows))[:8 if keep_ids else 7]
                types = [batch.schema.field(0).type, pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(),
                         pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, types)],
                    names=["doc_id", "piece", "start", "length", "ids_crc32", "task", "rank", "ids"][:len(columns)])

    return docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text")).mapInArrow(
        pieces, f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint, task int, rank bigint"
        + (", ids binary" if keep_ids else ""))


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, rounds: int = ROUNDS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that carry length, task and rank.

    ``pieces`` is read several times, so it should be a written table.  An empty
    table stays empty.
    """
    spark = pieces.sparkSession
    ship_package(spark)
    counted = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("task")
    earlier = counted.select("length", "task", (F.sum("n").over(before) - F.col("n")).alias("earlier"))
    counts = np.zeros(capacity + 1, np.int64)
    for row in counted.groupBy("length").agg(F.sum("n").alias("n")).collect():  # at most ``capacity`` rows
        counts[row["length"]] = row["n"]
    slots = lay_out(counts, capacity, rounds)
    slots = slots[np.lexsort((slots[:, 1], slots[:, 0]))]
    shared = spark.sparkContext.broadcast(slots)
    names = [f.name for f in pieces.schema if f.name not in ("task", "rank")]

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = shared.value
        order = table[:, 0] << 44 | table[:, 1]
        for frame in frames:
            length = frame["length"].to_numpy()
            rank = frame["rank"].to_numpy() + frame["earlier"].to_numpy()
            slot = table[np.searchsorted(order, length << 44 | rank, "right") - 1]
            sequence, side = np.divmod(rank - slot[:, 1], slot[:, 2])
            yield frame[names].assign(sequence_id=slot[:, 3] + sequence, offset=slot[:, 4] + side * length)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema if f.name in names)
    return pieces.join(earlier, ["length", "task"]).mapInPandas(
        place, f"{schema}, sequence_id bigint, offset bigint")


def pack_documents(docs: DataFrame, vocabulary: str, *, capacity: int = CAPACITY, keep_ids: bool = False,
                   **columns: str) -> DataFrame:
    """Cut documents into pieces and pack them into as few sequences as possible.

    Repeated rows and null ids are packed like any other document, and other
    columns are ignored.
    """
    pieces = cut_pieces(docs, vocabulary, capacity=capacity, keep_ids=keep_ids, **columns)
    return pack_pieces(materialize(pieces, "pieces"), capacity)


def run_packing(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Pack every stored document into sequences of 2048 ids."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    vocabulary = encoding.read_vocabulary(encoding.tokenizer_file("word_bpe_49k.json", tokenizers))
    return pack_documents(docs, vocabulary)
