"""A streaming source for sharded record streams (hosted data streams).

``ShardStreamSource`` is a Python data source (``format("shardstream")``)
with one input partition per shard per micro-batch.  Offsets are the last
sequence number read per shard and live in the query checkpoint, so a
restart resumes where the last committed batch ended.

The service is reached through a *client*, built on the driver and on the
executors from the ``client`` option, an import path ``"module:factory"``
called with the source options.  A client has ``shards()``,
``latest(shard)`` (the newest sequence number, or -1 for an empty shard)
and ``read(shard, after, upto)`` (records with ``after < seq <= upto``, as
``(sequence_number, arrival_epoch_ms, partition_key, data)``).
``JsonLinesShardClient`` serves shards from JSON-lines files in a shared folder.
"""

from __future__ import annotations

import importlib
import json
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path
from urllib.parse import quote, unquote

from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

# Arrival times travel as epoch milliseconds and become timestamps in Spark,
# so they do not depend on the session time zone.
SOURCE_SCHEMA = ("shard_id string, sequence_number bigint, arrival_ms bigint, "
                 "partition_key string, data binary")


def load_client(options: dict):
    module_name, factory = options["client"].split(":")
    return getattr(importlib.import_module(module_name), factory)(options)


@dataclass
class ShardRange(InputPartition):
    shard: str
    after: int
    upto: int


class ShardStreamReader(DataSourceStreamReader):
    def __init__(self, options: dict) -> None:
        # Spark passes options case-insensitively; keep them lower-cased.
        self.options = {k.lower(): v for k, v in options.items()}
        self.start_position = self.options.get("startingposition", "latest").lower()

    def _latest(self) -> dict:
        client = load_client(self.options)
        return {shard: client.latest(shard) for shard in client.shards()}

    def initialOffset(self) -> dict:
        if self.start_position == "trim_horizon":
            return {shard: -1 for shard in load_client(self.options).shards()}
        return self._latest()

    def latestOffset(self) -> dict:
        return self._latest()

    def partitions(self, start: dict, end: dict) -> list[ShardRange]:
        return [ShardRange(shard, int(start.get(shard, -1)), int(upto))
                for shard, upto in end.items() if int(upto) > int(start.get(shard, -1))]

    def read(self, partition: ShardRange) -> Iterator[tuple]:
        client = load_client(self.options)
        for seq, arrival, key, data in client.read(partition.shard, partition.after,
                                                   partition.upto):
            yield (partition.shard, seq, arrival, key, data)

    def commit(self, end: dict) -> None:
        pass


class ShardStreamSource(DataSource):
    """``spark.readStream.format("shardstream").option("client", ...)``."""

    @classmethod
    def name(cls) -> str:
        return "shardstream"

    def schema(self) -> str:
        return SOURCE_SCHEMA

    def streamReader(self, schema) -> ShardStreamReader:
        return ShardStreamReader(dict(self.options))


def register(spark) -> None:
    """Register the ``shardstream`` format with ``spark``."""
    from streamlens.session import ship_package

    ship_package(spark)
    spark.dataSource.register(ShardStreamSource)


class JsonLinesShardClient:
    """Shards stored as JSON lines of ``{"seq", "arrival" (epoch ms), "key", "data"}`` objects.

    A shard is a file ``<folder>/<shard>.jsonl``, or a folder ``<folder>/shard=<shard>`` of
    files as Spark writes them.  Only one task's shard is open at a time.
    """

    def __init__(self, options: dict) -> None:
        self.folder = Path(options["folder"])

    def shards(self) -> list[str]:
        return sorted([f.stem for f in self.folder.glob("*.jsonl")]
                      + [unquote(f.name.removeprefix("shard=")) for f in self.folder.glob("shard=*")])

    def _records(self, shard: str):
        file = self.folder / f"{shard}.jsonl"
        files = [file] if file.exists() else (self.folder / f"shard={quote(shard)}").glob("part-*")
        for path in files:
            with path.open(encoding="utf-8") as lines:
                yield from (json.loads(line) for line in lines if line.strip())

    def latest(self, shard: str) -> int:
        last = -1
        for rec in self._records(shard):
            last = max(last, int(rec["seq"]))
        return last

    def read(self, shard: str, after: int, upto: int):
        for rec in self._records(shard):
            if after < int(rec["seq"]) <= upto:
                data = rec.get("data")
                yield (int(rec["seq"]), int(rec["arrival"]),
                       rec.get("key"),
                       None if data is None else bytes(data, "latin-1"))


def json_lines_client(options: dict) -> JsonLinesShardClient:
    return JsonLinesShardClient(options)


def shard_stream(spark, client: str, start: str = "latest", **options) -> object:
    """A streaming DataFrame over all shards, from the latest position by default."""
    register(spark)
    reader = (spark.readStream.format("shardstream").option("client", client)
              .option("startingPosition", start))
    for key, value in options.items():
        reader = reader.option(key, value)
    records = reader.load()
    return records.select("shard_id", "sequence_number",
                          F.timestamp_millis("arrival_ms").alias("arrival_timestamp"),
                          "partition_key", "data")
