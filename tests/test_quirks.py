"""Regression cases for edge behaviours: sizes, windows, keyword cleaning, empty
batches, block lists, message payloads and export records."""

from __future__ import annotations

import datetime as dt

from streamlens.functions.logs import parsed_requests
from streamlens.plans import access_logs, exports, numbers, words
from streamlens.streaming.sinks import write_batch

UTC = dt.timezone.utc
T0 = dt.datetime(2031, 3, 2, tzinfo=UTC)


def lines_df(spark, values, arrived=T0):
    return spark.createDataFrame([("f", i, arrived, v) for i, v in enumerate(values)],
                                 "src_file string, line_no int, arrived_at timestamp, value string")


def test_size_is_a_long_and_bytes_add_up(spark):
    # made-up log lines for the test
    log = spark.createDataFrame([
        ("a", 1, T0, '10.0.0.1 - - [02/Mar/2031:00:10:00 +0000] "GET / HTTP/1.1" 200 3000000000'),
        ("a", 2, T0, '10.0.0.1 - - [02/Mar/2031:00:20:00 +0000] "GET / HTTP/1.1" 200 3000000000'),
        ("a", 3, T0, '10.0.0.1 - - [02/Mar/2031:00:30:00 +0000] "GET / HTTP/1.1" 404 -'),
    ], "log_file string, line_no int, arrived_at timestamp, line string")
    row = access_logs.ip_traffic(parsed_requests(log)).first()
    assert row["requests"] == 3 and row["bytes"] == 6000000000


def test_reduce_by_key_and_window_uses_length_and_slide(spark):
    reqs = spark.createDataFrame([(T0 + dt.timedelta(seconds=s), 200, None) for s in range(0, 600, 30)],
                                 "ts timestamp, response_code int, content_size long")
    windows = access_logs.window_request_total(reqs).collect()
    assert all(r["window_end"] - r["window_start"] == dt.timedelta(minutes=6) for r in windows)
    assert all(r["window_end"].minute % 4 == 0 for r in windows)


def test_windows_without_rows_give_no_zero_counts(spark):
    reqs = spark.createDataFrame([(T0, 200, 1), (T0 + dt.timedelta(hours=5), 200, 1)],
                                 "ts timestamp, response_code int, content_size long")
    assert all(r["n"] > 0 for r in access_logs.window_status_counts(reqs).collect())


def test_keyword_class_can_empty_a_keyword_which_is_dropped(spark):
    got = words.top_keywords(lines_df(spark, ["1234 ABCD don't x"])).collect()
    assert sorted(r["keyword"] for r in got) == ["abcd", "don't"]


def test_top_keywords_keeps_250(spark):
    values = [" ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26 % 26)}x" for i in range(300))]
    got = words.top_keywords(lines_df(spark, values)).collect()
    assert len(got) == 250 and sorted(r["rank"] for r in got) == list(range(1, 251))


def test_empty_batches_and_buckets_are_accepted(spark, tmp_path):
    empty = lines_df(spark, []).limit(0)
    assert words.running_word_count(empty).count() == 0
    write_batch(empty, str(tmp_path / "out"), 0)
    assert spark.read.parquet(str(tmp_path / "out")).count() == 0
    got = numbers.sum_of_squares(lines_df(spark, ["x y", ""])).collect()
    assert [int(r["total"]) for r in got] == [0]


def test_blocklist_drops_only_listed_words(spark):
    terms = spark.createDataFrame([("blocked", "Free")], "list_name string, term string")
    counts = {r["word"]: r["n"] for r in words.blocked_word_count(lines_df(spark, ["free Free"]), terms).collect()}
    assert counts == {"free": 1}


def test_export_records_are_objects_keyed_by_vendor(spark):
    trips = spark.createDataFrame([(1, None, "1", None), (2, "V", None, "C")],
                                  "pickup_timestamp long, vendor_id string, rate_code string, payment_type string")
    rows = {r["partition_key"]: r["record"] for r in exports.trip_records(trips, limit=5).collect()}
    assert rows == {"unknown": '{"pickup_timestamp":1,"rate_code":"1"}',
                    "V": '{"pickup_timestamp":2,"vendor_id":"V","payment_type":"C"}'}
