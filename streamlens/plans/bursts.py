"""Alerts on users who are suddenly mentioned far more often than during the day before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamlens.session import materialize
from streamlens.sources.tables import read_table

BASE_HOURS = 24


def mention_bursts(interactions: DataFrame, least: int = 5, deviations: int = 3) -> DataFrame:
    """Hours in which a user's mentions exceed the mean of the 24 hours before by three deviations.

    Hours without a mention count as 0 in the ``baseline``, earlier bursts stay in it, and the first
    24 hours of the data have none.  With the sum S and the sum of squares Q over the 24 hours,
    n > mean + 3 * deviation is 24n - S > 3 * sqrt(24Q - S * S), which is decided in whole
    numbers.  Mentions are counted per user and hour first, so no task holds the rows of a
    user who is mentioned very often.
    """
    hour = F.floor(F.unix_seconds("ts") / 3600).alias("hour")
    mentions = interactions.where("interaction = 'MT' AND user_b IS NOT NULL AND ts IS NOT NULL")
    hourly = materialize(mentions.groupBy(F.col("user_b").alias("user_id"), hour).agg(F.count(F.lit(1)).alias("n")),
                         "hourly_mentions")
    first = hourly.agg(F.min("hour")).first()[0] or 0
    before = Window.partitionBy("user_id").orderBy("hour").rangeBetween(-BASE_HOURS, -1)
    n = F.col("n").cast("decimal(18,0)")
    based = hourly.select("user_id", "hour", "n", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("total"),
                          F.coalesce(F.sum(n * n).over(before), F.lit(0)).cast("decimal(38,0)").alias("squares"))
    total = F.col("total").cast("decimal(18,0)")
    above = (BASE_HOURS * F.col("n") - F.col("total")).cast("decimal(18,0)")
    spread = (BASE_HOURS * F.col("squares") - total * total) * deviations ** 2
    return based.where((F.col("hour") >= first + BASE_HOURS) & (F.col("n") >= least) & (above > 0)
                       & (above * above > spread)).select(
        F.timestamp_seconds(F.col("hour") * 3600).alias("bucket_start"), "user_id", "n",
        (F.col("total") / BASE_HOURS).alias("baseline"))


def run_mention_bursts(spark: SparkSession, folder: str) -> DataFrame:
    return mention_bursts(read_table(spark, folder, "interactions"))


# --- the same result stated in DuckDB SQL over the stored tables --------------

MENTION_BURSTS_SQL = """
WITH h AS (
  SELECT user_b AS user_id, epoch_us(ts) // 3600000000 AS hour, count(*) AS n FROM interactions
  WHERE interaction = 'MT' AND user_b IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2
), b AS (
  SELECT a.user_id, a.hour, a.n, coalesce(sum(p.n), 0) AS s, coalesce(sum(p.n * p.n), 0) AS q
  FROM h a LEFT JOIN h p ON p.user_id = a.user_id AND p.hour BETWEEN a.hour - 24 AND a.hour - 1
  GROUP BY 1, 2, 3
)
SELECT to_timestamp(hour * 3600) AS bucket_start, user_id, n, s / 24 AS baseline FROM b
WHERE hour >= (SELECT min(hour) FROM h) + 24 AND n >= 5 AND 24 * n > s
  AND (24 * n - s) * (24 * n - s) > 9 * (24 * q - s * s)
"""
