"""Jobs that plug user-supplied Python functions into table and stream jobs.

The functions below stand for code a user brings; the adapters in
``streamlens.operators.udfs`` and ``streamlens.streaming.batches`` run them on
Spark in Arrow batches, per micro-batch, or as a partial-then-final fold.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.functions.numbers import integer_tokens, to_integer
from streamlens.functions.records import decoded_records
from streamlens.functions.text import split_single_space
from streamlens.operators.udfs import filter_rows, flat_map_rows, fold_by_key, map_column
from streamlens.session import new_work_dir
from streamlens.sources.tables import read_table, stream_table
from streamlens.streaming import sinks
from streamlens.streaming.batches import run_paired_batches, transform_each_batch


# --- user code ---------------------------------------------------------------

def words_in_line(line: str | None) -> int | None:
    """Number of white-space separated words of a line."""
    return None if line is None else len(line.split())


def has_text(line: str | None) -> bool:
    """True for lines with something other than white space."""
    return line is not None and line.strip() != ""


def long_words(row: dict):
    """Yield each word longer than three characters with its position."""
    for pos, word in enumerate((row["value"] or "").split(), start=1):
        if len(word) > 3:
            yield {"src_file": row["src_file"], "line_no": row["line_no"], "pos": pos,
                   "word": word}


def batch_vocabulary(batch: DataFrame) -> DataFrame:
    """Distinct words and lines of one micro-batch of inbox lines."""
    return (batch.select(F.explode(split_single_space("value")).alias("word"))
            .agg(F.count_distinct("word").alias("distinct_words"),
                 F.count(F.lit(1)).alias("tokens")))


def shared_words(files: DataFrame, broker: DataFrame) -> DataFrame:
    """Words seen in the same micro-batch both in the inbox and on the broker."""
    left = files.select(F.explode(split_single_space("line")).alias("word")).distinct()
    right = broker.select(F.explode(split_single_space("line")).alias("word")).distinct()
    return left.join(right, "word").where(F.col("word") != "")


# --- jobs --------------------------------------------------------------------

def user_function_map(lines: DataFrame) -> DataFrame:
    """Non-blank lines with their word count, both computed by user functions."""
    kept = filter_rows(lines.select("src_file", "line_no", "value"), has_text, "value")
    return map_column(kept, words_in_line, "value", "words", "int").select(
        "src_file", "line_no", "words")


def user_function_rows(lines: DataFrame) -> DataFrame:
    """Words longer than three characters, one row each, from a user generator."""
    return flat_map_rows(lines.select("src_file", "line_no", "value"), long_words,
                         "src_file string, line_no int, pos int, word string")


def user_function_fold(number_lines: DataFrame) -> DataFrame:
    """Greatest common divisor of each file's integers, folded with ``math.gcd``."""
    ints = (number_lines.select("src_file", F.explode(integer_tokens("value")).alias("_t"))
            .select("src_file", to_integer("_t").alias("x")).where(F.col("x").isNotNull()))
    return fold_by_key(ints, "src_file", "x", math.gcd, "bigint", "gcd")


def run_user_function_map(spark: SparkSession, folder: str) -> DataFrame:
    return user_function_map(read_table(spark, folder, "text_lines"))


def run_user_function_rows(spark: SparkSession, folder: str) -> DataFrame:
    return user_function_rows(read_table(spark, folder, "text_lines"))


def run_user_function_fold(spark: SparkSession, folder: str) -> DataFrame:
    return user_function_fold(read_table(spark, folder, "number_lines"))


def run_batch_transform(spark: SparkSession, folder: str) -> DataFrame:
    """Apply ``batch_vocabulary`` to each micro-batch of the inbox line stream."""
    work = new_work_dir(spark, "batch_transform")
    transform_each_batch(stream_table(spark, folder, "text_lines", max_files_per_trigger=1),
                         batch_vocabulary, f"{work}/out", f"{work}/checkpoint")
    return sinks.read_batches(spark, f"{work}/out").select("distinct_words", "tokens")


def run_paired_batch_transform(spark: SparkSession, folder: str) -> DataFrame:
    """Apply ``shared_words`` to matching micro-batches of the inbox and broker streams."""
    work = new_work_dir(spark, "paired_batch_transform")
    files = stream_table(spark, folder, "text_lines").select(F.col("value").alias("line"))
    broker = decoded_records(stream_table(spark, folder, "broker_records")
                             .where(F.col("topic") == "text-lines")).select("line")
    run_paired_batches(files, broker, shared_words, f"{work}/out", f"{work}/checkpoint")
    return sinks.read_batches(spark, f"{work}/out", "word string")
