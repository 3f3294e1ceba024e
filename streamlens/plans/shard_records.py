"""Decoding of records read from sharded data streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.functions.records import decode_utf8
from streamlens.session import new_work_dir
from streamlens.streaming import sinks
from streamlens.streaming.runner import run_until_done

DECODED_SCHEMA = ("shard_id string, sequence_number bigint, arrival_timestamp timestamp, "
                  "payload string")


def decode_shard_records(records: DataFrame) -> DataFrame:
    """Records with a valid UTF-8 payload, the *whole* payload as ``payload``.

    Input has the shard record shape (``shard_id``, ``sequence_number``,
    ``arrival_timestamp``, ``data``); undecodable or empty records are
    skipped without stopping the stream.
    """
    return (records.select("shard_id", "sequence_number", "arrival_timestamp",
                           decode_utf8("data").alias("payload"))
            .where(F.col("payload").isNotNull()))


def decode_stream(records: DataFrame) -> DataFrame:
    """Decode a shard record stream until it has read what is available;
    return the decoded records written to the sink."""
    spark = records.sparkSession
    work = new_work_dir(spark, "shard_decode")
    run_until_done(sinks.to_batch_folders(decode_shard_records(records), f"{work}/out",
                                          f"{work}/checkpoint"))
    return sinks.read_batches(spark, f"{work}/out", DECODED_SCHEMA)
