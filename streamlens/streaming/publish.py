"""Publishing rows from the workers to an outside store.

``publish_partitions`` opens one client per partition on the executors and
sends the partition's records in batches, so no record passes through the
Spark driver and a connection is reused for a whole partition.

A client is any object with ``put_records(stream, records)`` (``records`` a
list of ``(data, partition_key)`` pairs) and ``close()``; it is built on the
executor by a picklable factory.
"""

from __future__ import annotations

import json
import os
import time
from collections.abc import Callable, Iterable

from pyspark import TaskContext
from pyspark.sql import DataFrame

from streamlens.session import ship_package

ClientFactory = Callable[[], object]


class JsonLinesClient:
    """A client that appends records to one JSON-lines file per partition.

    Each partition writes ``part-<partition>.jsonl`` below ``folder`` and a
    retried task rewrites its own file, so retries add no copies.  The folder
    must be on a file system every executor can write to.
    """

    def __init__(self, folder: str) -> None:
        self.folder = folder
        os.makedirs(folder, exist_ok=True)
        ctx = TaskContext.get()
        part = ctx.partitionId() if ctx else 0
        self._file = open(os.path.join(folder, f"part-{part:05d}.jsonl"), "w", encoding="utf-8")

    def put_records(self, stream: str, records: list[tuple[str, str]]) -> None:
        for data, key in records:
            self._file.write(json.dumps({"stream": stream, "partition_key": key,
                                         "record": data}) + "\n")

    def close(self) -> None:
        self._file.close()


class JsonLinesClientFactory:
    """Picklable factory of ``JsonLinesClient`` for one folder."""

    def __init__(self, folder: str) -> None:
        self.folder = folder

    def __call__(self) -> JsonLinesClient:
        return JsonLinesClient(self.folder)


def put_all_records(kinesis, stream: str, records: list[tuple[str, str]],
                    attempts: int = 8, wait_s: float = 0.1) -> None:
    """Put records, sending again those that the service refuses.

    The service may refuse single records of an accepted request, for instance
    beyond a shard's throughput.  Raises an error if some are refused each time.
    """
    entries = [{"Data": data.encode("utf-8"), "PartitionKey": key} for data, key in records]
    for attempt in range(attempts):
        answers = kinesis.put_records(StreamName=stream, Records=entries)["Records"]
        entries = [e for e, answer in zip(entries, answers) if answer.get("ErrorCode")]
        if not entries:
            return
        time.sleep(wait_s * 2 ** attempt)
    raise RuntimeError(f"{len(entries)} records were refused by stream {stream} {attempts} times")


class KinesisClientFactory:
    """Factory of a client for a hosted data stream, built with ``boto3``.

    ``boto3`` is imported on the executor; it must be installed there.
    """

    def __init__(self, region: str) -> None:
        self.region = region

    def __call__(self):
        import boto3

        kinesis = boto3.client("kinesis", region_name=self.region)

        class _Client:
            def put_records(self, stream: str, records: list[tuple[str, str]]) -> None:
                put_all_records(kinesis, stream, records)

            def close(self) -> None:
                pass

        return _Client()


def _chunks(rows: Iterable, size: int):
    chunk = []
    for row in rows:
        chunk.append(row)
        if len(chunk) == size:
            yield chunk
            chunk = []
    if chunk:
        yield chunk


def publish_partitions(df: DataFrame, factory: ClientFactory, stream: str,
                       data_col: str = "record", key_col: str = "partition_key",
                       batch_size: int = 500) -> None:
    """Send ``(data_col, key_col)`` of every row to ``stream``, one client per partition."""
    ship_package(df.sparkSession)

    def send(rows) -> None:
        client = factory()
        try:
            for chunk in _chunks(((r[data_col], r[key_col]) for r in rows), batch_size):
                client.put_records(stream, chunk)
        finally:
            client.close()

    df.select(data_col, key_col).foreachPartition(send)
