"""Jobs over key/value records from a message broker.

Records have the broker's shape: ``topic``, ``partition``, ``offset``,
``key``, ``value`` (binary), producer ``timestamp``.  The ``text-lines``
topic carries UTF-8 text lines, the ``user-actions`` topic JSON actions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.functions.records import decode_utf8, decoded_records, parse_actions
from streamlens.functions.text import split_single_space
from streamlens.operators.windows import bucket_start
from streamlens.session import new_work_dir
from streamlens.sources.tables import read_table, stream_table
from streamlens.streaming import sinks
from streamlens.streaming.keyed_table import KeyedTable
from streamlens.streaming.runner import run_with_state

TEXT_TOPIC = "text-lines"
ACTION_TOPIC = "user-actions"
HOUR = 3600
USER_SCHEMA = "user_key string, action string, at bigint, updated_at timestamp, partition int, offset bigint"


def broker_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "broker_records")


def broker_decode(records: DataFrame) -> DataFrame:
    """Records with a valid UTF-8 value, the whole value as ``line``."""
    return decoded_records(records).select("topic", "partition", "offset", "timestamp", "line")


def kafka_word_count(records: DataFrame, topic: str = TEXT_TOPIC) -> DataFrame:
    """Single-space tokens of text records per UTC hour of the record time."""
    lines = decoded_records(records.where(F.col("topic") == topic))
    tokens = lines.select(bucket_start("timestamp", HOUR).alias("bucket_start"),
                          F.explode(split_single_space("line")).alias("word"))
    return tokens.groupBy("bucket_start", "word").agg(F.count(F.lit(1)).alias("n"))


def run_kafka_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly word counts from a record stream, with offsets and state checkpointed.

    Stored records stand in for the broker here; ``streamlens.sources.broker``
    builds the same stream from a live topic.
    """
    work = new_work_dir(spark, "kafka_word_count")
    counts = kafka_word_count(stream_table(spark, folder, "broker_records"))
    run_with_state(spark, sinks.to_batch_folders(counts, f"{work}/history", f"{work}/checkpoint",
                                                 output_mode="update"))
    return sinks.read_latest_per_key(spark, f"{work}/history", ["bucket_start", "word"])


def broker_action_counts(records: DataFrame, topic: str = ACTION_TOPIC) -> DataFrame:
    """Running count per action of JSON action records."""
    actions = parse_actions(decoded_records(records.where(F.col("topic") == topic)))
    return (actions.where(F.col("action").isNotNull()).groupBy("action")
            .agg(F.count(F.lit(1)).alias("n")))


def combined_line_stream(text_lines: DataFrame, records: DataFrame,
                         topic: str = TEXT_TOPIC) -> DataFrame:
    """Lines from the file inbox and from the broker text topic, duplicates kept."""
    files = text_lines.select(F.lit("file").alias("source"), F.col("value").alias("line"),
                              F.col("arrived_at").alias("ts"))
    broker = decoded_records(records.where(F.col("topic") == topic)).select(
        F.lit("broker").alias("source"), "line", F.col("timestamp").alias("ts"))
    return files.unionByName(broker)


def user_changes(records: DataFrame, topic: str = ACTION_TOPIC) -> DataFrame:
    """Changes to the table of users' latest actions; a row without ``action`` deletes its user.

    Records with a null, empty or undecodable key are skipped, and so are values that
    are no JSON object with a text ``action`` and an integer ``at``.
    """
    keyed = (records.where(F.col("topic") == topic).withColumn("user_key", decode_utf8("key"))
             .where("user_key <> ''").withColumn("line", decode_utf8("value")))
    parsed = parse_actions(keyed).where("value IS NULL OR (action IS NOT NULL AND at IS NOT NULL)")
    return parsed.select("user_key", "action", "at", F.col("timestamp").alias("updated_at"), "partition", "offset")


def latest_user_actions(records: DataFrame, table_path: str, checkpoint: str) -> DataFrame:
    """Follow a change log of user actions; return each user's latest action.

    Later is decided by record time, then partition, then offset.  Deletions stay in
    the stored table, so an older action read after one doesn't bring its user back.
    """
    table = KeyedTable(table_path, USER_SCHEMA, ("user_key",), ("updated_at", "partition", "offset"))
    table.follow(user_changes(records), checkpoint)
    return table.read(records.sparkSession).where("action IS NOT NULL").select("user_key", "action", "at", "updated_at")


def run_latest_user_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Every user's latest action from the stored change log."""
    work = new_work_dir(spark, "latest_user_actions")
    return latest_user_actions(stream_table(spark, folder, "broker_records"), f"{work}/users", f"{work}/checkpoint")


def run_broker_decode(spark: SparkSession, folder: str) -> DataFrame:
    return broker_decode(broker_records(spark, folder))


def run_broker_action_counts(spark: SparkSession, folder: str) -> DataFrame:
    return broker_action_counts(broker_records(spark, folder))


def run_combined_line_stream(spark: SparkSession, folder: str) -> DataFrame:
    return combined_line_stream(read_table(spark, folder, "text_lines"),
                                broker_records(spark, folder))


# --- the same results stated in DuckDB SQL over the stored tables -------------

BROKER_DECODE_SQL = """
SELECT topic, partition, "offset", "timestamp", decode(value) AS line
FROM broker_records WHERE value IS NOT NULL AND TRY(decode(value)) IS NOT NULL
"""

KAFKA_WORD_COUNT_SQL = """
SELECT to_timestamp(epoch_us("timestamp") // 3600000000 * 3600) AS bucket_start, word, count(*) AS n
FROM broker_records, unnest(string_split(decode(value), ' ')) t(word)
WHERE topic = 'text-lines' AND value IS NOT NULL AND TRY(decode(value)) IS NOT NULL
GROUP BY 1, 2
"""

BROKER_ACTION_COUNTS_SQL = """
WITH v AS (
  SELECT TRY(decode(value)) AS s FROM broker_records WHERE topic = 'user-actions'
)
SELECT s::JSON->>'action' AS action, count(*) AS n FROM v
WHERE s IS NOT NULL AND json_valid(s) AND json_type(s::JSON) = 'OBJECT' AND json_type(s::JSON->'action') = 'VARCHAR'
GROUP BY 1
"""

COMBINED_LINE_STREAM_SQL = """
SELECT 'file' AS source, value AS line, arrived_at AS ts FROM text_lines
UNION ALL
SELECT 'broker', decode(value), "timestamp" FROM broker_records
WHERE topic = 'text-lines' AND value IS NOT NULL AND TRY(decode(value)) IS NOT NULL
"""

LATEST_USER_ACTIONS_SQL = """
WITH r AS (
  SELECT TRY(decode(key)) AS user_key, value IS NULL AS gone, TRY(decode(value)) AS v, "timestamp", partition, "offset"
  FROM broker_records WHERE topic = 'user-actions'
), p AS (
  SELECT *, CASE WHEN json_valid(v) AND json_type(v::JSON) = 'OBJECT' THEN v::JSON END AS j FROM r WHERE user_key <> ''
), a AS (
  SELECT *, CASE WHEN json_type(j->'action') = 'VARCHAR' THEN j->>'action' END AS action,
         CASE WHEN json_type(j->'at') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j->>'at' AS BIGINT) END AS "at"
  FROM p
)
SELECT user_key, action, "at", "timestamp" AS updated_at
FROM (SELECT * FROM a WHERE gone OR (action IS NOT NULL AND "at" IS NOT NULL)
      QUALIFY row_number() OVER (PARTITION BY user_key ORDER BY "timestamp" DESC, partition DESC, "offset" DESC) = 1)
WHERE NOT gone
"""
