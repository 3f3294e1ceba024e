"""Messages posted and interactions received, joined live per user and hour.

Both inputs are streams of their own.  Each is first counted per hour and user, and
the counts of an hour are joined once both watermarks have passed its end.  So the
state holds one row per user of the open hours and not the messages themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.functions.messages import messages_with_text
from streamlens.session import new_work_dir
from streamlens.sources.tables import read_table
from streamlens.streaming import sinks
from streamlens.streaming.runner import run_with_state

JOINS = ("inner", "left", "right", "full")


def hourly_counts(rows: DataFrame, ts: str, name: str, delay: str) -> DataFrame:
    """Rows per hour (a window of ``ts``) and ``user_id``, behind a watermark."""
    return (rows.withWatermark(ts, delay).groupBy(F.window(ts, "1 hour").alias("hour"), "user_id")
            .agg(F.count(F.lit(1)).alias(name)))


def message_interaction_join(messages: DataFrame, interactions: DataFrame, how: str = "full",
                             delay: str = "1 hour") -> DataFrame:
    """Per hour and user the messages posted (``posts``) and interactions received (``reactions``).

    ``how`` keeps the users on both sides (inner), those who posted (left), those who
    were reacted to (right) or all (full); a missing side is null.  Works on two streams
    and on two tables.  Messages need a text and a user, interactions a time and a receiver.
    """
    if how not in JOINS:
        raise ValueError(f"how must be one of {', '.join(JOINS)}")
    posted = messages_with_text(messages).where("user_id IS NOT NULL").select("received_at", "user_id")
    received = interactions.where("ts IS NOT NULL AND user_b IS NOT NULL").select("ts", F.col("user_b").alias("user_id"))
    joined = hourly_counts(posted, "received_at", "posts", delay).join(
        hourly_counts(received, "ts", "reactions", delay), ["hour", "user_id"], how)
    return joined.select(F.col("hour.start").alias("bucket_start"), "user_id", "posts", "reactions")


def join_streams(messages: DataFrame, interactions: DataFrame, how: str = "full", delay: str = "1 hour") -> DataFrame:
    """Join two streams until their stored files are read; return the hours closed so far."""
    spark = messages.sparkSession
    work = new_work_dir(spark, "message_interaction_join")
    run_with_state(spark, sinks.to_batch_folders(message_interaction_join(messages, interactions, how, delay),
                                                 f"{work}/hours", f"{work}/checkpoint"))
    return sinks.read_batches(spark, f"{work}/hours")


def message_interaction_table(spark: SparkSession, folder: str, how: str = "full") -> DataFrame:
    """The same join over the stored tables."""
    return message_interaction_join(read_table(spark, folder, "messages"), read_table(spark, folder, "interactions"), how)


MESSAGE_INTERACTION_JOIN_SQL = """
WITH m AS (
  SELECT received_at, payload::JSON AS j FROM messages
  WHERE json_valid(payload) AND json_type(payload::JSON) = 'OBJECT'
), l AS (
  SELECT epoch_us(received_at) // 3600000000 AS h, TRY_CAST(j->'user'->>'id' AS BIGINT) AS user_id, count(*) AS posts
  FROM m WHERE json_type(j->'text') = 'VARCHAR' AND json_type(j->'user'->'id') IN ('BIGINT', 'UBIGINT')
  GROUP BY 1, 2 HAVING user_id IS NOT NULL
), r AS (
  SELECT epoch_us(ts) // 3600000000 AS h, user_b AS user_id, count(*) AS reactions
  FROM interactions WHERE ts IS NOT NULL AND user_b IS NOT NULL GROUP BY 1, 2
)
SELECT to_timestamp(coalesce(l.h, r.h) * 3600) AS bucket_start, coalesce(l.user_id, r.user_id) AS user_id, posts, reactions
FROM l FULL JOIN r USING (h, user_id)
"""
