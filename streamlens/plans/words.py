"""Word counts and keyword rankings over lines of text files.

Input rows are lines of files dropped into an inbox folder: ``src_file``,
``line_no``, the file's landing time ``arrived_at`` and the line ``value``.
Unless said otherwise a token is a piece between single spaces, compared as
exact text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.functions.text import (
    clean_keyword,
    replace_separators,
    simple_lower,
    split_ascii_whitespace,
    split_single_space,
    split_unicode_whitespace,
    strip_whitespace,
)
from streamlens.operators.lookups import drop_listed, keep_listed
from streamlens.operators.ranking import top_k_per_group
from streamlens.operators.running import distinct_key_series, ordered_running_total
from streamlens.operators.windows import Agg, bucket_start, sliding_aggregate
from streamlens.session import new_work_dir
from streamlens.sources.tables import read_table, stream_table
from streamlens.streaming import sinks
from streamlens.streaming.runner import run_until_done, run_with_state, start_with_state

HOUR = 3600


def text_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "text_lines")


def words(lines: DataFrame, *keep: str) -> DataFrame:
    """One row per single-space token (``word``), with the ``keep`` columns."""
    return lines.select(*keep, F.explode(split_single_space("value")).alias("word"))


def blocked_terms(term_lists: DataFrame) -> DataFrame:
    """Terms of the ``blocked`` list, as ``word``.

    Used only in semi and anti joins, where a term listed twice still
    matches each token once, so no de-duplication shuffle is needed.
    """
    return term_lists.where(F.col("list_name") == "blocked").select(F.col("term").alias("word"))


# --- counts per hour and running counts --------------------------------------

def word_count(lines: DataFrame) -> DataFrame:
    """Occurrences of each token per UTC hour of arrival."""
    hourly = lines.select(bucket_start("arrived_at", HOUR).alias("bucket_start"), "value")
    return words(hourly, "bucket_start").groupBy("bucket_start", "word").agg(
        F.count(F.lit(1)).alias("n"))


def running_word_count(lines: DataFrame) -> DataFrame:
    """Occurrences of each token over everything read so far."""
    return words(lines).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def start_running_word_count(lines: DataFrame, history: str, checkpoint: str):
    """A streaming running word count writing changed counts batch by batch."""
    return sinks.to_batch_folders(running_word_count(lines), history, checkpoint,
                                  output_mode="update")


def run_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly word counts from a file stream of the inbox lines."""
    work = new_work_dir(spark, "word_count")
    counts = word_count(stream_table(spark, folder, "text_lines"))
    run_with_state(spark, sinks.to_batch_folders(counts, f"{work}/history", f"{work}/checkpoint",
                                                 output_mode="update"))
    return sinks.read_latest_per_key(spark, f"{work}/history", ["bucket_start", "word"])


def run_running_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Running word counts kept as checkpointed streaming state."""
    work = new_work_dir(spark, "running_word_count")
    run_with_state(spark, start_running_word_count(stream_table(spark, folder, "text_lines"),
                                                   f"{work}/history", f"{work}/checkpoint"))
    return sinks.read_latest_per_key(spark, f"{work}/history", ["word"])


def restartable_word_count(spark: SparkSession, source_folder: str, work: str,
                           first_run_files: int, glob: str = "*.parquet"):
    """Count words from stored files in two runs sharing one checkpoint.

    The first run reads the ``first_run_files`` oldest files in one
    micro-batch and stops; the second restarts from the checkpoint, reads the
    remaining files and stops.  Returns the final counts and both run summaries.
    """
    schema = "src_file string, line_no int, arrived_at timestamp, value string"

    def source(max_files: int) -> DataFrame:
        return (spark.readStream.schema(schema).option("maxFilesPerTrigger", str(max_files))
                .option("pathGlobFilter", glob).parquet(source_folder))

    history, checkpoint = f"{work}/history", f"{work}/checkpoint"
    first = start_running_word_count(source(first_run_files), history, checkpoint)
    # The first micro-batch starts at once; the long interval keeps a second
    # one from starting before the query is stopped.
    query = start_with_state(spark, first.trigger(processingTime="1 hour"))
    try:
        while query.exception() is None and not any(
                p.get("numInputRows", 0) > 0 for p in query.recentProgress):
            query.awaitTermination(0.2)
    finally:
        query.stop()
    first_summary = {"query_id": str(query.id), "run_id": str(query.runId)}
    second = run_with_state(spark, start_running_word_count(source(1 << 20), history, checkpoint))
    counts = sinks.read_latest_per_key(spark, history, ["word"])
    return counts, first_summary, second


def windowed_word_count(lines: DataFrame, watermark: str | None = None) -> DataFrame:
    """Token counts in 50-minute windows starting every 30 minutes of arrival."""
    source = lines.withWatermark("arrived_at", watermark) if watermark else lines
    tokens = words(source, "arrived_at")
    return sliding_aggregate(tokens, "arrived_at", 50 * 60, 30 * 60, ["word"],
                             [Agg("n", "count")])


def run_windowed_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Windowed word counts as a complete-mode stream with a 5-minute watermark.

    Complete output keeps every window, so the watermark drops no late row.
    """
    work = new_work_dir(spark, "windowed_word_count")
    counts = windowed_word_count(stream_table(spark, folder, "text_lines"), "5 minutes")
    run_with_state(spark, sinks.to_batch_folders(counts, f"{work}/snapshots", f"{work}/checkpoint",
                                                 output_mode="complete"))
    return sinks.read_latest_batch(spark, f"{work}/snapshots")


def sql_word_totals_batch(batch: DataFrame, path: str, batch_id: int,
                          view: str = "inbox_lines") -> None:
    """Count the words of one micro-batch with SQL over a named view.

    Each batch's partial totals go to their own batch folder; totals of an
    hour split over several batches are added up when read.
    """
    batch.createOrReplaceTempView(view)
    totals = batch.sparkSession.sql(f"""
        SELECT timestamp_micros(unix_micros(arrived_at) - pmod(unix_micros(arrived_at),
                                                               3600000000)) AS bucket_start,
               word, count(*) AS total
        FROM {view} LATERAL VIEW explode(split(value, ' ', -1)) t AS word
        GROUP BY 1, 2""")
    sinks.write_batch(totals, path, batch_id)


def run_sql_word_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly word totals from SQL run on each micro-batch of a stream."""
    work = new_work_dir(spark, "sql_word_totals")
    writer = (stream_table(spark, folder, "text_lines").writeStream
              .option("checkpointLocation", f"{work}/checkpoint")
              .foreachBatch(lambda df, bid: sql_word_totals_batch(df, f"{work}/partials", bid)))
    run_until_done(writer)
    partials = sinks.read_batches(spark, f"{work}/partials",
                                  "bucket_start timestamp, word string, total bigint")
    return partials.groupBy("bucket_start", "word").agg(
        F.sum("total").cast("bigint").alias("total"))


def vocabulary_growth(lines: DataFrame) -> DataFrame:
    """Per hour of arrival, the number of distinct tokens seen up to its end.

    This is the number of keys a running word count holds in its state after
    each hour; hours without lines are included and the count never falls.
    """
    seen = words(lines.select(bucket_start("arrived_at", HOUR).alias("bucket_start"), "value"), "bucket_start")
    return distinct_key_series(seen, "bucket_start", "word", "words", HOUR)


# --- rankings ----------------------------------------------------------------

def word_ranking(lines: DataFrame) -> DataFrame:
    """Words ranked by frequency after turning , . - into spaces and lower-casing.

    Ranks are numbered per block of equal count and first two characters (a
    prefix orders like the words it starts), in parallel, and offset by the
    sizes of the earlier blocks, so no single task sorts the whole vocabulary.
    """
    tokens = lines.select(F.explode(split_ascii_whitespace(
        simple_lower(replace_separators("value")))).alias("word"))
    counts = tokens.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    keyed = counts.withColumn("_neg_n", -F.col("n")).withColumn("_prefix", F.substring("word", 1, 2))
    ranked = ordered_running_total(keyed, ["word"], None, ["_neg_n", "_prefix"],
                                   number_col="rank")
    return ranked.select("word", "n", "rank")


def top_keywords(lines: DataFrame, k: int = 250) -> DataFrame:
    """The ``k`` most frequent cleaned keywords (longer than 3 characters) per hour."""
    tokens = lines.select(
        bucket_start("arrived_at", HOUR).alias("bucket_start"),
        F.explode(split_single_space(strip_whitespace(F.lower("value")))).alias("token"))
    keywords = (tokens.where(F.length("token") > 3)
                .select("bucket_start", clean_keyword("token").alias("keyword"))
                .where(F.col("keyword") != ""))
    counts = keywords.groupBy("bucket_start", "keyword").agg(F.count(F.lit(1)).alias("n"))
    ranked = top_k_per_group(counts, ["bucket_start"],
                             [F.col("n").desc(), F.col("keyword").asc()], k)
    return ranked.select("bucket_start", F.col("rank").cast("int"), "keyword", "n")


# --- block list --------------------------------------------------------------

def blocked_word_count(lines: DataFrame, term_lists: DataFrame) -> DataFrame:
    """Running word count without the words on the block list."""
    kept = drop_listed(words(lines), blocked_terms(term_lists), ["word"])
    return kept.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def blocked_word_total(lines: DataFrame, term_lists: DataFrame) -> DataFrame:
    """Number of token occurrences removed by the block list (one row)."""
    dropped = keep_listed(words(lines), blocked_terms(term_lists), ["word"])
    return dropped.agg(F.count(F.lit(1)).alias("dropped"))


# --- per-line jobs -----------------------------------------------------------

def line_tokens(lines: DataFrame) -> DataFrame:
    """Each line's non-white-space tokens with their 1-based position."""
    exploded = lines.select("src_file", "line_no",
                            F.posexplode(split_unicode_whitespace("value")).alias("pos", "token"))
    return exploded.select("src_file", "line_no", (F.col("pos") + 1).cast("int").alias("pos"),
                           "token")


def bucket_line_counts(lines: DataFrame) -> DataFrame:
    """Lines received per UTC hour of arrival."""
    return (lines.groupBy(bucket_start("arrived_at", HOUR).alias("bucket_start"))
            .agg(F.count(F.lit(1)).alias("lines")))


# --- runners over stored tables ----------------------------------------------

def run_word_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return word_ranking(text_lines(spark, folder))


def run_top_keywords(spark: SparkSession, folder: str) -> DataFrame:
    return top_keywords(text_lines(spark, folder))


def run_blocked_word_count(spark: SparkSession, folder: str) -> DataFrame:
    return blocked_word_count(text_lines(spark, folder), read_table(spark, folder, "term_lists"))


def run_blocked_word_total(spark: SparkSession, folder: str) -> DataFrame:
    return blocked_word_total(text_lines(spark, folder), read_table(spark, folder, "term_lists"))


def run_line_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return line_tokens(text_lines(spark, folder))


def run_vocabulary_growth(spark: SparkSession, folder: str) -> DataFrame:
    return vocabulary_growth(text_lines(spark, folder))


def run_bucket_line_counts(spark: SparkSession, folder: str) -> DataFrame:
    return bucket_line_counts(text_lines(spark, folder))


# --- the same results stated in DuckDB SQL over the stored tables -------------

_HOUR_OF_ARRIVAL = "to_timestamp(epoch_us(arrived_at) // 3600000000 * 3600)"

WORD_COUNT_SQL = f"""
SELECT {_HOUR_OF_ARRIVAL} AS bucket_start, word, count(*) AS n
FROM text_lines, unnest(string_split(value, ' ')) t(word) GROUP BY 1, 2
"""

RUNNING_WORD_COUNT_SQL = """
SELECT word, count(*) AS n FROM text_lines, unnest(string_split(value, ' ')) t(word) GROUP BY 1
"""

RESTARTABLE_WORD_COUNT_SQL = RUNNING_WORD_COUNT_SQL

WINDOWED_WORD_COUNT_SQL = """
SELECT to_timestamp(start_s) AS window_start, to_timestamp(start_s + 3000) AS window_end,
       word, count(*) AS n
FROM (SELECT (epoch_us(arrived_at) // 1800000000 - i) * 1800 AS start_s, arrived_at, value
      FROM text_lines, range(2) r(i)) w, unnest(string_split(value, ' ')) t(word)
WHERE epoch_us(arrived_at) < (start_s + 3000) * 1000000
GROUP BY start_s, word
"""

SQL_WORD_TOTALS_SQL = f"""
SELECT {_HOUR_OF_ARRIVAL} AS bucket_start, word, count(*) AS total
FROM text_lines, unnest(string_split(value, ' ')) t(word) GROUP BY 1, 2
"""

WORD_RANKING_SQL = """
WITH c AS (
  SELECT word, count(*) AS n
  FROM text_lines,
       unnest(regexp_split_to_array(lower(translate(value, ',.-', '   ')), '[ \\t\\n\\r\\x0B\\f]+')) t(word)
  WHERE word <> '' GROUP BY 1
)
SELECT word, n, row_number() OVER (ORDER BY n DESC, word) AS rank FROM c
"""

BLOCKED_WORD_COUNT_SQL = """
SELECT word, count(*) AS n FROM text_lines, unnest(string_split(value, ' ')) t(word)
WHERE word NOT IN (SELECT term FROM term_lists WHERE list_name = 'blocked') GROUP BY 1
"""

BLOCKED_WORD_TOTAL_SQL = """
SELECT count(*) AS dropped FROM text_lines, unnest(string_split(value, ' ')) t(word)
WHERE word IN (SELECT term FROM term_lists WHERE list_name = 'blocked')
"""

VOCABULARY_GROWTH_SQL = """
WITH firsts AS (
  SELECT word, min(epoch_us(arrived_at) // 3600000000) AS h
  FROM text_lines, unnest(string_split(value, ' ')) t(word) GROUP BY 1
), hours AS (
  SELECT range AS h FROM range((SELECT min(epoch_us(arrived_at)) // 3600000000 FROM text_lines),
                               (SELECT max(epoch_us(arrived_at)) // 3600000000 FROM text_lines) + 1)
)
SELECT to_timestamp(hours.h * 3600) AS bucket_start,
       CAST((SELECT count(*) FROM firsts WHERE firsts.h <= hours.h) AS BIGINT) AS words
FROM hours
"""

BUCKET_LINE_COUNTS_SQL = f"""
SELECT {_HOUR_OF_ARRIVAL} AS bucket_start, count(*) AS lines FROM text_lines GROUP BY 1
"""


def socket_word_count(lines: DataFrame, batch_interval: str = "10 seconds") -> DataFrame:
    """Words per batch of socket lines, a batch being a tumbling interval of the
    arrival ``timestamp`` (so results do not depend on trigger timing)."""
    tokens = lines.select(bucket_start("timestamp", batch_interval).alias("batch_start"),
                          F.explode(split_single_space("value")).alias("word"))
    return tokens.groupBy("batch_start", "word").agg(F.count(F.lit(1)).alias("n"))
