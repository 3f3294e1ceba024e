"""Stored keyed tables, two-stream joins, visits and influence scores, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import json
import os
import random
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from streamlens.plans import access_logs, broker, engagement, interactions
from streamlens.sources.tables import SCHEMAS
from streamlens.streaming import sinks
from streamlens.streaming.runner import run_until_done

T0 = dt.datetime(2031, 3, 2, tzinfo=dt.timezone.utc)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def file_stream(spark, table: str, batches: list[list[dict]]):
    """A stream that reads each list of rows as one micro-batch, in this order."""
    folder = tempfile.mkdtemp(prefix="streamlens-feed-")
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write.parquet(f"{folder}/b{i}")
        for name in os.listdir(f"{folder}/b{i}"):
            os.utime(f"{folder}/b{i}/{name}", (1_000_000 + i,) * 2)
    return spark.readStream.schema(SCHEMAS[table]).option("maxFilesPerTrigger", "1").parquet(f"{folder}/b*")


def action(user, value, seconds, offset, topic="user-actions"):
    return {"topic": topic, "partition": 0, "offset": offset, "key": None if user is None else bytearray(user),
            "value": None if value is None else bytearray(value), "timestamp": at(seconds)}


def posted(action_name, when) -> bytes:
    return json.dumps({"user": "x", "action": action_name, "at": when}).encode()


CHANGES = [action(b"ann", posted("buy", 1), 10, 1), action(b"ann", posted("sell", 2), 20, 2), action(b"ann", None, 15, 3),
           action(b"bob", posted("buy", 3), 10, 4), action(b"bob", None, 30, 5), action(b"cy", None, 5, 6),
           action(b"cy", posted("look", 4), 5, 7), action(b"", posted("buy", 5), 50, 8), action(None, posted("buy", 6), 50, 9),
           action(b"\xff\xfe", posted("buy", 7), 50, 10), action(b"ann", b"{broken", 90, 11),
           action(b"ann", posted("no", "text"), 90, 12), action(b"ann", posted("other", 1), 99, 13, "text-lines"),
           action(b"ann", b'{"action": 5, "at": 1}', 90, 14), action(b"dee", posted("buy", 2**63), 1, 15)]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_user_table_is_the_same_for_any_reading_order_and_split(spark, seed):
    r = random.Random(seed)
    rows = r.sample(CHANGES, len(CHANGES))
    cuts = sorted(r.sample(range(1, len(rows)), {1: 0, 2: 4, 3: 13}[seed]))
    stream = file_stream(spark, "broker_records", [rows[a:b] for a, b in itertools.pairwise([0, *cuts, len(rows)])])
    work = tempfile.mkdtemp(prefix="streamlens-users-")
    users = broker.latest_user_actions(stream, f"{work}/table", f"{work}/checkpoint").collect()
    assert sorted((u["user_key"], u["action"], u["at"]) for u in users) == [("ann", "sell", 2), ("cy", "look", 4)]


def message(seq, seconds, message_id, text="hi", user=1):
    return {"seq": seq, "received_at": at(seconds), "payload": json.dumps({"id": message_id, "text": text, "user": {"id": user}})}


def reaction(user, seconds):
    return {"user_a": 1, "user_b": user, "ts": None if seconds is None else at(seconds), "interaction": "MT"}


@pytest.mark.parametrize("how", engagement.JOINS)
def test_joined_streams_equal_the_joined_tables(spark, how):
    posts = [[message(1, 10, 1, user=1), message(2, 20, 2, user=1), message(3, 3599, 3, user=2), message(4, 30, 4, user=None)],
             [message(5, 3600, 5, user=2), message(6, 9000, 6, user=3), message(7, 9001, 7, None, 4)]]
    received = [[reaction(1, 5), reaction(5, 3000), reaction(None, 3), reaction(1, None)],
                [reaction(2, 3700), reaction(2, 3700), reaction(1, 9500)]]
    # Rows of a later day close the hours before; their own stay open.
    closing = 3 * 86400
    left = file_stream(spark, "messages", [*posts, [message(99, closing, 99, user=0)]])
    right = file_stream(spark, "interactions", [*received, [reaction(0, closing)]])
    streamed = engagement.join_streams(left, right, how).collect()
    tables = [spark.createDataFrame(sum(rows, []), SCHEMAS[name]) for rows, name in [(posts, "messages"), (received, "interactions")]]
    assert sorted(map(str, streamed)) == sorted(map(str, engagement.message_interaction_join(*tables, how).collect()))
    rows = {(int((r["bucket_start"].replace(tzinfo=dt.timezone.utc) - T0).total_seconds()) // 3600, r["user_id"]):
            (r["posts"], r["reactions"]) for r in streamed}
    every = {(0, 1): (2, 1), (0, 2): (1, None), (0, 5): (None, 1), (1, 2): (1, 2), (2, 3): (1, None), (2, 1): (None, 1)}
    assert rows == {k: v for k, v in every.items() if not (how in ("inner", "left") and v[0] is None
                                                           or how in ("inner", "right") and v[1] is None)}


def test_joined_streams_keep_no_more_state_parts_than_cores(spark, monkeypatch):
    work = tempfile.mkdtemp(prefix="streamlens-parts-")
    monkeypatch.setattr(engagement, "new_work_dir", lambda *_: work)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        left = file_stream(spark, "messages", [[message(1, 10, 1, user=1)], [message(2, 3 * 86400, 2, user=0)]])
        right = file_stream(spark, "interactions", [[reaction(1, 5)], [reaction(0, 3 * 86400)]])
        rows = engagement.join_streams(left, right).collect()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "13"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert [(r["user_id"], r["posts"], r["reactions"]) for r in rows] == [(1, 1, 1)]
    parts = [p for p in os.listdir(f"{work}/checkpoint/state/0") if p.isdigit()]
    assert 0 < len(parts) <= spark.sparkContext.defaultParallelism


def test_visits_end_after_more_than_half_an_hour(spark):
    late = 86400 - 600
    visits = {"a": [(0, 1), (1800, 2), (3600, None)], "b": [(0, None), (1801, None)], "c": [(late, 5), (late + 1700, 6), (late + 1700, 6)]}
    rows = [(ip, at(s), size) for ip, hits in visits.items() for s, size in hits]
    reqs = spark.createDataFrame(rows, "ip string, ts timestamp, content_size bigint")
    want = {("a", 0, 3600, 3, 3), ("b", 0, 0, 1, None), ("b", 1801, 1801, 1, None), ("c", late, late + 1700, 3, 17)}

    def seen(df):
        seconds = [F.unix_seconds(c) - int(T0.timestamp()) for c in ("session_start", "session_end")]
        return {tuple(r) for r in df.select("ip", *seconds, "requests", "bytes").collect()}

    assert seen(access_logs.visitor_sessions(reqs)) == want
    work = tempfile.mkdtemp(prefix="streamlens-visits-")
    order = ["a 3600 0", "a 0 1", "b 0 0", "b 1801 0", f"c {late} 5", f"c {late + 1700} 6", f"c {late + 1700} 6", "a 1800 2", f"z {9 * 86400} 1"]
    for i, lines in enumerate([order[:4], order[4:8], order[8:]]):
        path = f"{work}/{i}.txt"
        with open(path, "w") as out:
            out.write("\n".join(lines))
        os.utime(path, (1_000_000 + i,) * 2)
    parts = F.split("value", " ")
    stream = spark.readStream.option("maxFilesPerTrigger", "1").text(f"{work}/*.txt").select(
        parts[0].alias("ip"), F.timestamp_seconds(parts[1].cast("long") + int(T0.timestamp())).alias("ts"), parts[2].cast("long").alias("content_size"))
    # The middle request of visitor a arrives last and joins what looked like two visits.
    run_until_done(sinks.to_batch_folders(access_logs.visitor_session_stream(stream, delay="2 days"), f"{work}/out", f"{work}/cp"))
    streamed = seen(sinks.read_batches(spark, f"{work}/out"))
    assert {v[:4] for v in streamed} == {v[:4] for v in want}


def test_influence_equals_the_solved_equations(spark):
    r = random.Random(2)
    links = [(r.choice([1, 1, 2, 3, 4, 5]), r.choice([1, 2, 6, 7, 8])) for _ in range(60)] + [(9, 9), (10, 11)]
    rows = [{"user_a": a, "user_b": b, "interaction": "RT"} for a, b in links] + [
        {"user_a": 50, "user_b": 1, "interaction": "MT"}, {"user_a": None, "user_b": 1, "interaction": "RT"}]
    scores = {x["user_id"]: x["score"] for x in interactions.retweet_influence(spark.createDataFrame(rows, SCHEMAS["interactions"])).collect()}
    users = sorted({u for link in links for u in link})
    passes = np.zeros((len(users),) * 2)
    for a, b in links:
        passes[users.index(b), users.index(a)] += 1
    sent = passes.sum(axis=0)
    passes = np.where(sent > 0, passes / np.maximum(sent, 1), 1 / len(users))
    want = np.linalg.solve(np.eye(len(users)) - 0.85 * passes, np.full(len(users), 0.15 / len(users)))
    np.testing.assert_allclose([scores[u] for u in users], want, rtol=1e-4)
    assert len(scores) == len(users) and sum(scores.values()) == pytest.approx(1)
    assert interactions.retweet_influence(spark.createDataFrame([], SCHEMAS["interactions"])).count() == 0


def test_arrival_lag_comes_from_the_files(spark):
    folder = tempfile.mkdtemp(prefix="streamlens-logs-")
    line = '10.0.0.1 - - [02/Mar/2031:00:00:{:02d} +0000] "GET /a HTTP/1.1" 200 5'
    for name, lines, arrived in [("a", [line.format(10), line.format(50), "broken\rline", ""], 40.5), ("b", ["x"], 7200)]:
        path = os.path.join(folder, name)
        with open(path, "w", newline="") as out:
            out.write("".join(text + "\n" for text in lines))
        os.utime(path, (at(arrived).timestamp(),) * 2)
    found = access_logs.follow_arrival_lag(spark, folder).orderBy("bucket_start").collect()
    assert [tuple(r)[1:] for r in found] == [(4, 2, 30, 10.0), (1, 0, None, None)]
