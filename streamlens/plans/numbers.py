"""Integer histograms and sums over lines of integer files.

Each line of ``value`` holds integer tokens separated by ASCII white space;
tokens that are not 64-bit integers are skipped (see
``streamlens.functions.numbers``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.functions.numbers import EXACT, exact_square, integer_tokens, residue, to_integer
from streamlens.operators.windows import bucket_start
from streamlens.session import new_work_dir
from streamlens.sources.tables import read_table, stream_table
from streamlens.streaming import sinks
from streamlens.streaming.runner import run_with_state

HOUR = 3600
# Values added to every hour by ``bucket_values_with_fixed``.
FIXED_VALUES = [7, 8, 9]


def number_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "number_lines")


def integers(lines: DataFrame, *keep: str) -> DataFrame:
    """One row per integer token (``x``), with the ``keep`` columns."""
    tokens = lines.select(*keep, F.explode(integer_tokens("value")).alias("_token"))
    return tokens.select(*keep, to_integer("_token").alias("x")).where(F.col("x").isNotNull())


def residue_histogram(lines: DataFrame) -> DataFrame:
    """Integers per remainder modulo 10, per UTC hour of file arrival."""
    hourly = lines.select(bucket_start("arrived_at", HOUR).alias("bucket_start"), "value")
    return (integers(hourly, "bucket_start").groupBy("bucket_start", residue("x").alias("r"))
            .agg(F.count(F.lit(1)).alias("n")))


def running_residue_histogram(lines: DataFrame) -> DataFrame:
    """Integers per remainder modulo 10 over everything read so far."""
    return integers(lines).groupBy(residue("x").alias("r")).agg(F.count(F.lit(1)).alias("n"))


def run_running_residue_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """The running histogram kept as checkpointed streaming state."""
    work = new_work_dir(spark, "running_residue_histogram")
    counts = running_residue_histogram(stream_table(spark, folder, "number_lines"))
    run_with_state(spark, sinks.to_batch_folders(counts, f"{work}/history", f"{work}/checkpoint",
                                                 output_mode="update"))
    return sinks.read_latest_per_key(spark, f"{work}/history", ["r"])


def sum_of_squares(lines: DataFrame) -> DataFrame:
    """Exact sum of squared integers per UTC hour; 0 for hours with none."""
    tokens = lines.select(bucket_start("arrived_at", HOUR).alias("bucket_start"),
                          F.explode_outer(integer_tokens("value")).alias("_token"))
    squares = exact_square(to_integer("_token"))
    return (tokens.groupBy("bucket_start")
            .agg(F.coalesce(F.sum(squares), F.lit(0)).cast(EXACT).alias("total")))


def value_square_pairs(lines: DataFrame) -> DataFrame:
    """Each integer token as ``[x, x*x]`` with its 1-based position in the line."""
    tokens = lines.select("src_file", "line_no",
                          F.posexplode(integer_tokens("value")).alias("_pos", "_token"))
    valued = tokens.select("src_file", "line_no", (F.col("_pos") + 1).cast("int").alias("pos"),
                           to_integer("_token").alias("x")).where(F.col("x").isNotNull())
    return valued.select("src_file", "line_no", "pos",
                         F.array(F.col("x").cast(EXACT), exact_square("x")).alias("pair"))


def bucket_values_with_fixed(lines: DataFrame) -> DataFrame:
    """Per hour with rows: its integers plus the fixed values 7, 8 and 9."""
    hourly = lines.select(bucket_start("arrived_at", HOUR).alias("bucket_start"), "value")
    received = integers(hourly, "bucket_start").select("bucket_start", F.col("x").alias("value"))
    fixed = (hourly.select("bucket_start").distinct()
             .select("bucket_start", F.explode(F.array(*[F.lit(v).cast("bigint")
                                                         for v in FIXED_VALUES])).alias("value")))
    return received.unionByName(fixed)


def run_residue_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return residue_histogram(number_lines(spark, folder))


def run_sum_of_squares(spark: SparkSession, folder: str) -> DataFrame:
    return sum_of_squares(number_lines(spark, folder))


def run_value_square_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return value_square_pairs(number_lines(spark, folder))


def run_bucket_values_with_fixed(spark: SparkSession, folder: str) -> DataFrame:
    return bucket_values_with_fixed(number_lines(spark, folder))


# --- the same results stated in DuckDB SQL over the stored tables -------------

_INTEGERS = """
WITH tokens AS (
  SELECT src_file, line_no, arrived_at, t.token, t.pos
  FROM number_lines,
       unnest(regexp_split_to_array(value, '[ \\t\\n\\r\\x0B\\f]+')) WITH ORDINALITY AS t(token, pos)
), ints AS (
  SELECT src_file, line_no, arrived_at, TRY_CAST(token AS BIGINT) AS x
  FROM tokens WHERE regexp_full_match(token, '[+-]?[0-9]+')
)
"""

RESIDUE_HISTOGRAM_SQL = _INTEGERS + """
SELECT to_timestamp(epoch_us(arrived_at) // 3600000000 * 3600) AS bucket_start,
       CAST(((x % 10) + 10) % 10 AS INTEGER) AS r, count(*) AS n
FROM ints WHERE x IS NOT NULL GROUP BY 1, 2
"""

RUNNING_RESIDUE_HISTOGRAM_SQL = _INTEGERS + """
SELECT CAST(((x % 10) + 10) % 10 AS INTEGER) AS r, count(*) AS n FROM ints WHERE x IS NOT NULL GROUP BY 1
"""

SUM_OF_SQUARES_SQL = _INTEGERS + """
, hours AS (SELECT DISTINCT epoch_us(arrived_at) // 3600000000 AS h FROM number_lines)
SELECT to_timestamp(h * 3600) AS bucket_start,
       CAST(coalesce((SELECT sum(CAST(x AS HUGEINT) * x) FROM ints
                      WHERE x IS NOT NULL AND epoch_us(arrived_at) // 3600000000 = h), 0)
            AS DECIMAL(38, 0)) AS total
FROM hours
"""

BUCKET_VALUES_WITH_FIXED_SQL = _INTEGERS + """
SELECT to_timestamp(epoch_us(arrived_at) // 3600000000 * 3600) AS bucket_start, x AS value
FROM ints WHERE x IS NOT NULL
UNION ALL
SELECT to_timestamp(h * 3600), v
FROM (SELECT DISTINCT epoch_us(arrived_at) // 3600000000 AS h FROM number_lines),
     (VALUES (7), (8), (9)) f(v)
"""
