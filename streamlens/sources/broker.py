"""Message-broker (Kafka) and socket sources.

The Kafka source needs the ``spark-sql-kafka`` package on the classpath
(``--packages org.apache.spark:spark-sql-kafka-0-10_2.13:<spark version>``).
Its rows have the broker record shape used throughout this library:
``key``, ``value`` (binary), ``topic``, ``partition``, ``offset``,
``timestamp``, ``timestampType``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def kafka_options(servers: str, topics: Sequence[str] | str, starting_offsets: str = "latest",
                  max_offsets_per_trigger: int | None = None,
                  fetch_max_bytes: int | None = None,
                  extra: dict[str, str] | None = None) -> dict[str, str]:
    """Options subscribing to ``topics`` from the latest offsets on first start.

    After a restart the checkpointed offsets take precedence over
    ``starting_offsets``, so nothing is skipped or read twice.  A query fails
    when offsets it has not read have expired; pass ``failOnDataLoss`` in
    ``extra`` to skip them instead.
    """
    topic_list = [topics] if isinstance(topics, str) else list(topics)
    options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": ",".join(topic_list),
        "startingOffsets": starting_offsets,
    }
    if max_offsets_per_trigger:
        options["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    if fetch_max_bytes:
        options["kafka.fetch.max.bytes"] = str(fetch_max_bytes)
    options.update(extra or {})
    return options


def kafka_stream(spark: SparkSession, servers: str, topics: Sequence[str] | str,
                 **kwargs) -> DataFrame:
    """A streaming DataFrame of broker records from ``topics``."""
    return spark.readStream.format("kafka").options(
        **kafka_options(servers, topics, **kwargs)).load()


def socket_options(host: str, port: int, include_timestamp: bool = True) -> dict[str, str]:
    """Options for reading text lines from a TCP socket."""
    return {"host": host, "port": str(port), "includeTimestamp": str(include_timestamp).lower()}


def socket_lines(spark: SparkSession, host: str, port: int,
                 include_timestamp: bool = True) -> DataFrame:
    """Lines (``value``) arriving on a socket, stamped with arrival ``timestamp``.

    A socket source cannot replay after a failure; use it for demos only.
    """
    return spark.readStream.format("socket").options(
        **socket_options(host, port, include_timestamp)).load()
