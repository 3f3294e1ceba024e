"""Language of texts by compression.

Each language has a sample of its labelled texts as a zstandard raw-content
dictionary.  A text is compressed with every dictionary, and the language whose
dictionary makes it smallest wins.  If the runner-up comes close, the answer is
marked as unreliable.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.session import ship_package

UNDETERMINED = "und"
# Bounds of the labelled sample that becomes a language's dictionary.
SAMPLE_TEXTS = 400
SAMPLE_CHARS = 1000
DICTIONARY_BYTES = 1 << 17
LEVEL = 5
# Long texts are compressed in pieces, so that the dictionary helps everywhere and not what came before.
PIECE_BYTES = 1 << 12
MIN_MARGIN = 0.02
# White space, digits, underscores and ASCII punctuation say nothing about the language.
NO_LETTERS = re.compile(r"[\s\d!-@\[-`{-~]+")


@dataclass(frozen=True)
class Language:
    """A learned language: its label and the text its dictionary holds."""

    name: str
    sample: bytes


def letters_only(text: str) -> bytes:
    return NO_LETTERS.sub(" ", text.lower()).strip().encode("utf-8", "replace")


def learn_languages(docs: DataFrame, *, text: str = "text", lang: str = "lang", sample_texts: int = SAMPLE_TEXTS,
                    sample_chars: int = SAMPLE_CHARS) -> list[Language]:
    """The languages named in ``lang``, those with more distinct texts first.

    A dictionary is made of the first ``sample_chars`` characters of about
    ``sample_texts`` texts, those with the smallest hashes, so that copies count once
    and the same rows give the same dictionary.  Only this bounded sample reaches the
    driver.  Rows with a null text or language are left out.
    """
    rows = docs.select(F.col(lang).cast("string").alias("lang"), F.col(text).cast("string").alias("text")).where(
        "lang IS NOT NULL AND text IS NOT NULL").withColumn("mark", F.xxhash64("text"))
    counts = rows.select("lang", "mark").distinct().groupBy("lang").agg(F.count("*").alias("n")).collect()
    sizes = {r["lang"]: r["n"] for r in counts}
    # Hashes are spread evenly, so a limit that fits the language's size picks the sample in place.
    limits = [(name, -(1 << 63) + min((1 << 64) - 1, (sample_texts << 64) // n)) for name, n in sizes.items()]
    samples = (rows.join(F.broadcast(docs.sparkSession.createDataFrame(limits, "lang string, last long")), "lang")
               .where("mark <= last").groupBy("lang", "mark")
               .agg(F.min(F.substring("text", 1, sample_chars)).alias("text")).collect())
    texts: dict[str, list[bytes]] = {}
    for row in sorted(samples, key=lambda r: (r["lang"], r["mark"])):
        texts.setdefault(row["lang"], []).append(letters_only(row["text"]))
    return [Language(name, b" ".join(texts[name])[:DICTIONARY_BYTES])
            for name in sorted(texts, key=lambda name: (-sizes[name], name)) if any(texts[name])]


def make_compressors(languages: list[Language]) -> list[zstandard.ZstdCompressor]:
    settings = zstandard.ZstdCompressionParameters.from_level(
        LEVEL, write_content_size=False, write_checksum=False, write_dict_id=False)
    compressors = []
    for language in languages:
        sample = zstandard.ZstdCompressionDict(language.sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        sample.precompute_compress(compression_params=settings)
        compressors.append(zstandard.ZstdCompressor(dict_data=sample, compression_params=settings))
    return compressors


def closest_language(text: str | None, compressors: list[zstandard.ZstdCompressor]) -> tuple[int | None, float]:
    """Index of the language that compresses ``text`` best, and by what share it beats the next one.

    Of equal languages the first wins.  Without a letter or a language the index is None.
    """
    letters = letters_only(text or "")
    if not compressors or not any(map(str.isalpha, letters.decode())):
        return None, 0.0
    pieces = [letters[at:at + PIECE_BYTES] for at in range(0, len(letters), PIECE_BYTES)]
    sizes = [sum(len(c.compress(piece)) for piece in pieces) for c in compressors]
    best = sizes.index(min(sizes))
    others = sizes[:best] + sizes[best + 1:]
    return best, 1 - sizes[best] / min(others) if others else 1.0


def identify_languages(docs: DataFrame, languages: list[Language], *, doc_id: str = "doc_id", text: str = "text",
                       min_margin: float = MIN_MARGIN) -> DataFrame:
    """One row per input row: doc_id, lang_pred, score and reliable.

    ``score`` is the share by which the best dictionary beats the next one, and
    ``reliable`` is false where that is under ``min_margin``: the caller should treat
    such an answer as rejected.  Texts that are null or hold no letter are ``und`` with
    score 0, and so is every text if no language was learned.  Repeated rows get equal
    answers, other columns are ignored and an empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    kind = dict(docs.select(F.col(doc_id)).dtypes)[doc_id]

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = make_compressors(languages)
        for batch in batches:
            found = [closest_language(t.as_py(), compressors) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([UNDETERMINED if i is None else languages[i].name for i, _ in found], pa.string()),
                 pa.array([score for _, score in found], pa.float64()),
                 pa.array([i is not None and score >= min_margin for i, score in found], pa.bool_())],
                names=["doc_id", "lang_pred", "score", "reliable"])

    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text")).mapInArrow(
        identify, f"doc_id {kind}, lang_pred string, score double, reliable boolean")


def run_language_id(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every stored document, learned from four fifths of them.

    Documents whose id has a checksum divisible by 5 are held out, to measure how many
    answers are right.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(True))
    languages = learn_languages(docs.where(~held_out))
    return identify_languages(docs, languages).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "reliable")
