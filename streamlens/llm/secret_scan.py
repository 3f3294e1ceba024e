"""Secret scan with inferred credential formats.

Three fixed rules find the usual credentials: assigned values, access keys and
long hexadecimal strings.  What they find is a labelled sample, from which a
probabilistic automaton is inferred for each kind: the values form a prefix tree
over character classes, and states whose outgoing frequencies agree (Hoeffding
bound) are merged.  Every other token of eight characters or more, and every part of it between
separators, is then scored by how likely it is under the closest format, per
character.  It is reported where it is as likely as the credentials themselves
and far more likely than under the format of ordinary tokens, inferred in the same way,
so labelled values that are plain words don't make every word a secret.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.session import materialize, ship_package

ASSIGN = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
# The first match in a run of these characters starts with the run and takes all of it.
HEX = re.compile(r"[0-9a-f]{32,}")
TOKEN = re.compile(r"[A-Za-z0-9+/_.=-]{8,}")
PARTS = re.compile("[^=/]+"), re.compile("[^=/.]+")
KINDS = ("assign", "access", "hex")
LEAST_LENGTH = 8

EXAMPLES = 400        # labelled values of each kind that an automaton is inferred from
MERGE_CONFIDENCE = 0.05
KEPT_VERDICTS = 4096  # latest symbol strings whose verdict a task remembers,
LONGEST_KEPT = 64     # none of them longer than this
ODDS = math.log(1000)  # ordinary tokens for each secret outside the fixed rules
CLASSES = str.maketrans({c: k for k, cs in {
    "0": "0123456789", "a": "abcdef", "z": "ghijklmnopqrstuvwxyz", "A": "ABCDEF", "Z": "GHIJKLMNOPQRSTUVWXYZ"}.items()
    for c in cs})
SPAN = pa.struct([("start", pa.int64()), ("rank", pa.int32()), ("kind", pa.string()), ("end", pa.int64()),
                  ("value", pa.string())])
SPANS = "array<struct<start:bigint,rank:int,kind:string,end:bigint,value:string>>"


def fixed_spans(text: str) -> list[tuple]:
    """(start, rank of the kind, kind, end, value) of what the fixed rules find, by start, then kind."""
    found = []
    lower = text.lower()
    if any(w in lower for w in ASSIGN_WORDS):
        found += [(m.start(), 0, "assign", m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST_LENGTH]
    if "AKIA" in text:
        found += [(m.start(), 1, "access", m.end(), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [(m.start(), 2, "hex", m.end(), m[0]) for m in HEX.finditer(text)]
    return sorted(found)


def token_parts(token: str) -> list[tuple[int, int]]:
    """Where a value may stand in a token, longest first: all of it, after a name and '=', and between separators."""
    name = token.find("=") + 1
    found = {(start, end) for start in (0, name) for end in (len(token), len(token.rstrip(".")))}
    for part in PARTS:
        found.update(m.span() for m in part.finditer(token))
    return sorted((p for p in found if p[1] - p[0] >= LEAST_LENGTH), key=lambda p: (p[0] - p[1], p))


def replace_spans(text: str, spans: list[tuple], mask: str) -> str:
    """The text with ``mask`` for each span; overlapping spans give one."""
    kept, at = [], 0
    for start, _, _, end, _ in sorted(spans):
        if start >= at:
            kept += (text[at:start], mask)
        at = max(at, end)
    return "".join(kept) + text[at:]


def symbols(value: str) -> str:
    """Character classes: digits, letters a-f and others in each case, and every other character as it is."""
    return value.translate(CLASSES) + "$"


class FormatAutomaton:
    """A probabilistic automaton inferred from values by merging states of their prefix tree."""

    def __init__(self, values: list[str], confidence: float = MERGE_CONFIDENCE):
        self.next: list[dict[str, int]] = [{}]
        self.count: list[Counter] = [Counter()]
        for value in values:
            state = 0
            for c in symbols(value):
                self.count[state][c] += 1
                if c not in self.next[state]:
                    self.next[state][c] = len(self.next)
                    self.next.append({})
                    self.count.append(Counter())
                state = self.next[state][c]
        self.bound = math.sqrt(math.log(2 / confidence) / 2)
        kept, seen = [0], {0}
        fringe = [(0, c) for c in sorted(self.next[0])]
        while fringe:
            state, c = fringe.pop(0)
            new = self.next[state][c]
            if new in seen:
                continue
            twin = next((k for k in kept if self._alike(k, new)), None)
            if twin is None:
                kept.append(new)
                seen.add(new)
                fringe += [(new, x) for x in sorted(self.next[new])]
            else:
                self.next[state][c] = twin
                self._fold(twin, new)
                fringe += [(k, x) for k in kept for x in sorted(self.next[k])
                           if self.next[k][x] not in seen and (k, x) not in fringe]
        self.floor = math.log(1e-4)
        self.cost = [{c: math.log(n / sum(self.count[s].values())) for c, n in self.count[s].items()}
                     for s in range(len(self.next))]
        scores = sorted(self.score(v) for v in values)
        self.least = scores[len(scores) // 50] if scores else math.inf

    def _alike(self, a: int, b: int) -> bool:
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            na, nb = sum(self.count[a].values()), sum(self.count[b].values())
            if not na or not nb:
                continue
            margin = self.bound * (1 / math.sqrt(na) + 1 / math.sqrt(nb))
            for c in set(self.count[a]) | set(self.count[b]):
                if abs(self.count[a][c] / na - self.count[b][c] / nb) > margin:
                    return False
            # Beneath rarely seen states every difference is within the margin.
            if margin < 1:
                todo += [(self.next[a][c], self.next[b][c]) for c in self.next[a] if c in self.next[b]
                         and self.next[a][c] != self.next[b][c] and self.next[b][c] > b]
        return True

    def _fold(self, into: int, tree: int) -> None:
        todo = [(into, tree)]
        while todo:
            into, tree = todo.pop()
            if into == tree:
                continue
            self.count[into].update(self.count[tree])
            for c, child in self.next[tree].items():
                if c in self.next[into]:
                    todo.append((self.next[into][c], child))
                else:
                    self.next[into][c] = child

    def score(self, value: str) -> float:
        """Mean log-likelihood per symbol, end included."""
        return self.score_symbols(symbols(value))

    def score_symbols(self, text: str) -> float:
        state, total = 0, 0.0
        for i, c in enumerate(text):
            if c not in self.cost[state]:
                return (total + self.floor * (len(text) - i)) / len(text)
            total += self.cost[state][c]
            state = self.next[state][c]
        return total / len(text)


class SecretFormats:
    """Formats of the labelled credentials, and that of ordinary tokens."""

    def __init__(self, labelled: list[list[str]], ordinary: list[str]):
        self.__setstate__(([FormatAutomaton(values) for values in labelled if values],
                           FormatAutomaton(ordinary) if ordinary else None))

    def __getstate__(self) -> tuple:
        return self.formats, self.ordinary

    def __setstate__(self, state: tuple) -> None:
        """Each copy sent to a task begins without verdicts."""
        self.formats, self.ordinary = state
        self.verdict = lru_cache(maxsize=KEPT_VERDICTS)(self.judge)

    def fits(self, value: str) -> bool:
        """True for a value that is like a credential and unlike ordinary tokens.

        That depends only on its symbols, which most words share with many others.
        """
        text = symbols(value)
        return self.verdict(text) if len(text) <= LONGEST_KEPT else self.judge(text)

    def judge(self, text: str) -> bool:
        scores = [(f.score_symbols(text), f.least) for f in self.formats]
        best = max((score for score, least in scores if score >= least), default=None)
        return best is not None and (
            self.ordinary is None or (best - self.ordinary.score_symbols(text)) * len(text) >= ODDS)

    def spans(self, text: str, known: list[tuple]) -> list[tuple]:
        """Spans of kind ``format``: values that fit and that no known span touches."""
        found, at = [], 0
        for m in TOKEN.finditer(text) if self.formats else ():
            token = m[0]
            parts = [(0, len(token))] if token.isalnum() else token_parts(token)
            fitting = [p for p in parts if self.fits(token[p[0]:p[1]])]
            if not fitting:
                continue
            while at < len(known) and known[at][3] <= m.start():
                at += 1
            taken = []
            for s in known[at:]:
                if s[0] >= m.end():
                    break
                taken.append((s[0], s[3]))
            for start, end in fitting:
                begin, stop = m.start() + start, m.start() + end
                if not any(a < stop and b > begin for a, b in taken):
                    taken.append((begin, stop))
                    found.append((begin, 3, "format", stop, token[start:end]))
        return found


def find_examples(docs: DataFrame, text: str) -> DataFrame:
    """(kind, value) of what the fixed rules find, and of one ordinary token from the rest of each text."""
    ship_package(docs.sparkSession)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value in batch.column(0):
                value = value.as_py() or ""
                spans = fixed_spans(value)
                rows += [(s[2], s[4]) for s in spans]
                rest = TOKEN.findall(replace_spans(value, spans, " "))
                if rest:
                    rows.append(("ordinary", min(rest, key=xxhash.xxh32_intdigest)))
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.string()) for i in (0, 1)],
                                             names=["kind", "value"])

    return docs.select(F.col(text).cast("string").alias("text")).mapInArrow(scan, "kind string, value string")


def infer_formats(docs: DataFrame, text: str = "text", examples: int = EXAMPLES) -> SecretFormats:
    """The formats of a table's credentials, each from at most ``examples`` distinct values.

    The sample takes the values with the smallest hashes, so it is the same in
    every run.  Only it is read by the driver.
    """
    values = materialize(find_examples(docs, text), "secrets").distinct()
    samples = [[r["value"] for r in values.filter(F.col("kind") == kind).orderBy(
        F.xxhash64("value"), "value").limit(examples).collect()] for kind in (*KINDS, "ordinary")]
    return SecretFormats(samples[:-1], samples[-1])


def find_secrets(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
                 examples: int = EXAMPLES) -> DataFrame:
    """One row per input row: doc_id and ``spans`` (start, rank, kind, end, value), by start, then kind.

    Positions are code points, the end exclusive.  Spans of kind ``format`` come
    from the inferred formats; without a single labelled credential there are none.
    Null texts are empty, null ids and repeated rows stay as they are, other columns
    are ignored, and an empty table gives an empty result.  The texts are read
    twice, once to infer the formats, and never shuffled.
    """
    formats = infer_formats(docs, text, examples)
    kind = dict(docs.select(F.col(doc_id)).dtypes)[doc_id]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.name for f in SPAN]
        for batch in batches:
            found = []
            for value in batch.column(1):
                value = value.as_py() or ""
                spans = fixed_spans(value)
                found.append([dict(zip(names, s)) for s in sorted(spans + formats.spans(value, spans))])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(SPAN))], names=["doc_id", "spans"])

    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text")).mapInArrow(
        scan, f"doc_id {kind}, spans {SPANS}")


def mask_secrets(docs: DataFrame, *, text: str = "text", mask: str = "[secret]",
                 examples: int = EXAMPLES) -> DataFrame:
    """The rows with every secret in their text replaced by ``mask``.

    All rows, columns and null texts stay; overlapping secrets give one mask.  The
    texts are read twice, once to infer the formats, and never shuffled.
    """
    formats = infer_formats(docs, text, examples)

    def masked(value: str) -> str:
        spans = fixed_spans(value)
        return replace_spans(value, spans + formats.spans(value, spans), mask)

    @F.pandas_udf("string")
    def mask_texts(values: pd.Series) -> pd.Series:
        return values.map(masked, na_action="ignore")

    return docs.withColumn(text, mask_texts(F.col(text)))


def run_secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every stored document: counts by kind, a digest of the fixed rules' spans, and all spans."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_secrets(docs)

    def joined(spans: F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def number(kind: str) -> F.Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    fixed = F.filter("spans", lambda s: s["kind"] != "format")
    return found.select("doc_id", *map(number, KINDS), F.sha2(joined(fixed), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))
