"""Option mapping of the broker and socket sources (no live service is contacted)."""

from __future__ import annotations

from streamlens.sources.broker import kafka_options, socket_options


def test_kafka_options_subscribe_from_latest():
    options = kafka_options("broker-1:9092,broker-2:9092", ["text-lines", "user-actions"],
                            max_offsets_per_trigger=1000, fetch_max_bytes=15728640)
    assert options == {
        "kafka.bootstrap.servers": "broker-1:9092,broker-2:9092",
        "subscribe": "text-lines,user-actions",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "1000",
        "kafka.fetch.max.bytes": "15728640",
    }


def test_kafka_options_accept_one_topic_and_extras():
    options = kafka_options("b:9092", "text-lines", starting_offsets="earliest",
                            extra={"kafka.security.protocol": "SSL"})
    assert options["subscribe"] == "text-lines"
    assert options["startingOffsets"] == "earliest"
    assert options["kafka.security.protocol"] == "SSL"


def test_socket_options_stamp_arrival_time():
    assert socket_options("localhost", 9999) == {"host": "localhost", "port": "9999",
                                                "includeTimestamp": "true"}
