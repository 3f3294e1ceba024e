"""Document quality rules: fixed counts plus divergence from language references.

A document is described by two histograms, its character classes and its share
of common words.  Both are compared with reference histograms of ordinary prose
in several languages by Jensen-Shannon distance (base 2, so between 0 and 1);
the closest language counts.  Short documents have noisy histograms, so each
distance is used only from a minimum length on, and texts with letters that none of
these languages has are not judged by their words.

Everything is column expressions: one pass over the table, no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"

# Share of all words of running prose that each common word makes up.
COMMON_WORDS = {
    "en": {"the": .060, "of": .035, "and": .030, "to": .027, "in": .022, "a": .021,
           "is": .012, "that": .011, "for": .010, "it": .009, "with": .008, "as": .007,
           "was": .007, "on": .007, "be": .006, "by": .006, "are": .005, "this": .005},
    "fr": {"de": .050, "la": .030, "le": .028, "les": .022, "et": .022, "des": .018,
           "en": .014, "un": .012, "du": .012, "une": .011, "que": .010, "est": .010,
           "pour": .008, "qui": .008, "dans": .008, "par": .006, "au": .006, "sur": .005},
    "de": {"die": .035, "der": .034, "und": .028, "in": .018, "den": .012, "zu": .011,
           "das": .010, "von": .010, "mit": .009, "ist": .009, "sich": .008, "des": .008,
           "auf": .007, "ein": .007, "nicht": .007, "eine": .006, "für": .006, "im": .006},
    "es": {"de": .060, "la": .038, "que": .030, "el": .028, "en": .026, "y": .025,
           "los": .017, "a": .017, "se": .012, "del": .012, "las": .011, "un": .010,
           "por": .009, "con": .009, "no": .009, "una": .008, "para": .007, "es": .007},
    "it": {"di": .035, "e": .028, "che": .020, "la": .020, "il": .018, "in": .015,
           "a": .014, "un": .013, "per": .012, "è": .011, "una": .010, "non": .010,
           "del": .010, "le": .009, "i": .009, "della": .009, "si": .009, "con": .008},
    "pt": {"de": .045, "a": .030, "o": .028, "e": .027, "que": .025, "do": .018,
           "da": .017, "em": .014, "um": .011, "para": .011, "não": .010, "com": .009,
           "uma": .009, "os": .009, "no": .009, "se": .008, "na": .008, "por": .007},
    "nl": {"de": .050, "van": .025, "het": .025, "een": .022, "en": .021, "in": .018,
           "is": .013, "dat": .011, "op": .010, "te": .010, "voor": .009, "die": .009,
           "zijn": .008, "met": .008, "niet": .007, "aan": .006, "er": .006, "ook": .005},
}
# Letters that no language above uses; a larger share of them than names bring shows another language.
OTHER_LETTERS = r"[\p{L}&&[^a-zA-ZàâäáãæçéèêëíìîïñóòôöõœúùûüÿßÀÂÄÁÃÆÇÉÈÊËÍÌÎÏÑÓÒÔÖÕŒÚÙÛÜŸẞªº]]"
MAX_OTHER_LETTERS = 0.01
# Share of all characters of running prose in each class; the rest are lower-case letters.
CHARACTER_CLASSES = {
    "upper": (r"\p{Lu}", .030),
    "digits": (r"\p{N}", .010),
    "symbols": (r"[\p{S}#*%&@/\\]", .003),
    "punctuation": (r"[\p{P}&&[^#*%&@/\\]]", .030),
}
SPACE_SHARE = .160

MAX_CLASS_DISTANCE = 0.30
MAX_WORD_DISTANCE = 0.34
MIN_CLASS_WORDS = 50
MIN_COMMON_WORDS = 100


def _divergence(p: Column, q: Column) -> Column:
    """One bin's share of the Jensen-Shannon divergence, in bits (0 log 0 is 0)."""
    def term(x: Column, y: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)
    return (term(p, q) + term(q, p)) / 2


def _distance(divergence: Column) -> Column:
    return F.sqrt(F.greatest(divergence, F.lit(0.0)))


def _word_distance(counts: Column, n_words: Column, reference: dict[str, float]) -> Column:
    """Distance of a text's common-word histogram, with one more bin for all other words."""
    shares = F.create_map(*[F.lit(x) for pair in reference.items() for x in pair])
    total = sum(reference.values())
    zero = F.struct(F.lit(0.0).alias("p"), F.lit(0.0).alias("q"), F.lit(0.0).alias("bits"))
    # Each word's two shares are looked up once here, as ``add`` needs them several times.
    known = F.filter(F.transform(counts, lambda word: F.struct(
        (word["n"] / n_words).alias("p"), F.try_element_at(shares, word["word"]).alias("q"))),
        lambda x: x["q"].isNotNull())

    def add(acc: Column, x: Column) -> Column:
        return F.struct((acc["p"] + x["p"]).alias("p"), (acc["q"] + x["q"]).alias("q"),
                        (acc["bits"] + _divergence(x["p"], x["q"])).alias("bits"))

    def finish(acc: Column) -> Column:
        unseen = (F.lit(total) - acc["q"]) / 2
        return acc["bits"] + unseen + _divergence(1 - acc["p"], F.lit(1 - total))

    return _distance(F.aggregate(known, zero, add, finish))


def _measures(rows: DataFrame, text: str) -> DataFrame:
    """Add ``_q_*`` columns with every count of the rules to rows whose text is not null."""
    t = F.col(text)
    trimmed = F.btrim(t, F.lit(SPACES))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE_RUN))
    lines = F.filter(F.split(t, "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    rows = rows.withColumns({"_q_words": words, "_q_lines": lines})
    w = F.col("_q_words")
    windows = F.transform(w, lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)))
    listed = sorted({x for words in COMMON_WORDS.values() for x in words})
    rows = rows.withColumns({
        "_q_n": F.size(w).cast("long"),
        # With single spaces alone, the words are the rest of the text.
        "_q_chars": F.when(F.rlike(t, F.lit(r"[\x20\x09-\x0D]{2}")) | (F.size(w) == 0), F.length(F.array_join(w, "")))
                     .otherwise(F.length(F.btrim(t, F.lit(SPACES))) - F.size(w) + 1).cast("long"),
        "_q_length": F.length(t),
        # Columns of their own, as an expression inside a condition is evaluated at each mention.
        **{f"_q_c_{name}": F.regexp_count(t, F.lit(pattern)) for name, (pattern, _) in CHARACTER_CLASSES.items()},
        "_q_other": F.regexp_count(t, F.lit(OTHER_LETTERS)),
        "_q_symbols": F.regexp_count(t, F.lit(r"[#*$%&|<>]")).cast("long"),
        "_q_dup_lines": (F.size("_q_lines") - F.size(F.array_distinct("_q_lines"))).cast("long"),
        "_q_hashes": F.slice(windows, F.lit(1), F.greatest(F.size(w) - 2, F.lit(0))),
        "_q_common": F.filter(w, lambda x: x.isin(listed)),
    })
    h = F.col("_q_hashes")
    # Most texts repeat no window.  In the others, equal windows stand side by side once sorted by hash, then place.
    rows = rows.withColumn("_q_windows", F.when(
        F.size(F.array_distinct(h)) == F.size(h), F.array().cast("array<struct<h:bigint,i:int>>")).otherwise(
        F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))))
    s, m = F.col("_q_windows"), F.col("_q_common")
    repeated = F.filter(s, lambda x, k: (x["h"] == F.get(s, k + 1)["h"])
                        | ((k > 0) & (x["h"] == F.get(s, F.greatest(k - 1, F.lit(0)))["h"])))
    rows = rows.withColumns({
        "_q_repeated": F.sort_array(F.transform(repeated, lambda x: x["i"])),
        "_q_counts": F.transform(F.array_distinct(m), lambda x: F.struct(
            x.alias("word"), (F.size(m) - F.size(F.array_remove(m, x))).alias("n"))),
    })
    # Words covered by the repeated windows, overlaps once.
    covered = F.aggregate("_q_repeated", F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
                          lambda acc, i: F.struct((acc["n"] + i + 3 - F.greatest(i, acc["end"])).alias("n"),
                                                  (i + 3).alias("end")),
                          lambda acc: acc["n"])
    return rows.withColumn("_q_repeat_words", covered.cast("long"))


def _class_distance(n_text: Column, n_chars: Column) -> Column:
    """Distance of a text's character classes, from the ``_q_c_*`` counts."""
    shares = [(F.col(f"_q_c_{name}") / n_text, share) for name, (_, share) in CHARACTER_CLASSES.items()]
    shares.append(((n_text - n_chars) / n_text, SPACE_SHARE))
    rest = F.greatest(1 - sum((p for p, _ in shares), F.lit(0.0)), F.lit(0.0))
    shares.append((rest, 1 - sum(q for _, q in shares)))
    return _distance(sum((_divergence(p, F.lit(q)) for p, q in shares), F.lit(0.0)))


def judge_documents(docs: DataFrame, text: str = "text", *,
                    max_class_distance: float = MAX_CLASS_DISTANCE,
                    max_word_distance: float = MAX_WORD_DISTANCE,
                    min_class_words: int = MIN_CLASS_WORDS,
                    min_common_words: int = MIN_COMMON_WORDS) -> DataFrame:
    """Judge every row: returns ``row`` (the input row as a struct) and ``quality`` (a struct).

    ``quality`` holds n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, class_distance, word_distance and kept.  Words
    are runs without ASCII white space.  ``base_failed`` is true for fewer than
    50 words or when over half of the words lie in three-word windows found
    twice.  A null or empty text has no words and fails.  A distance is null
    below its minimum number of words and then decides nothing; so is the word
    distance of a text in a language with other letters.  Repeated rows
    are judged alike, an empty table gives an empty result, and columns of the
    input never clash with the measures as they stay inside ``row``.
    """
    rows = _measures(docs.select(F.struct("*").alias("row"),
                                 F.coalesce(F.col(text), F.lit("")).alias("_q_text")), "_q_text")
    n = F.col("_q_n")
    nearest = F.least(*[_word_distance(F.col("_q_counts"), n, ref) for ref in COMMON_WORDS.values()])
    rows = rows.withColumns({
        "_q_failed": (n < 50) | (100 * F.col("_q_repeat_words") > 50 * n),
        "_q_class": F.when(n >= min_class_words, _class_distance(F.col("_q_length"), F.col("_q_chars"))),
        "_q_word": F.when(
            (n >= min_common_words) & (F.col("_q_other") <= MAX_OTHER_LETTERS * F.col("_q_length")), nearest),
    })
    strange = (F.coalesce(F.col("_q_class"), F.lit(0.0)) > max_class_distance) | (
        F.coalesce(F.col("_q_word"), F.lit(0.0)) > max_word_distance)
    return rows.select("row", F.struct(
        n.alias("n_words"), F.col("_q_chars").alias("word_chars"), F.col("_q_symbols").alias("n_symbols"),
        F.col("_q_dup_lines").alias("n_dup_lines"), F.col("_q_repeat_words").alias("n_repeat_words"),
        F.col("_q_failed").alias("base_failed"), F.col("_q_class").alias("class_distance"),
        F.col("_q_word").alias("word_distance"), (~F.col("_q_failed") & ~strange).alias("kept")).alias("quality"))


def keep_good_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows that pass every quality rule, with their own columns."""
    # A condition that Spark may evaluate only once per row: else the optimizer copies every
    # measure into the filter, again and again, and takes minutes to plan it.
    once = F.monotonically_increasing_id() >= 0
    return judge_documents(docs, text).withColumn("kept", F.col("quality.kept") & once).filter("kept").select("row.*")


def run_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every stored document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return judge_documents(docs).select("row.doc_id", "quality.*")
