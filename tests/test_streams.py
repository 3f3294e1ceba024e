"""Streaming queries run for real over files the tests write, and read back."""

from __future__ import annotations

import datetime as dt
import gc
import json
import os
import tempfile

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from streamlens.plans import access_logs, interactions, orders, words
from streamlens.sources.shards import shard_stream
from streamlens.sources.tables import SCHEMAS, read_table, stream_csv_files
from streamlens.streaming import sinks
from streamlens.streaming.live_view import start_live_view
from streamlens.streaming.runner import run_until_done
from streamlens.streaming.state import freeze_loaded_modules, make_idle_state_updater
from tests.conftest import folder

UTC = dt.timezone.utc
T0 = dt.datetime(2031, 3, 2, tzinfo=UTC)


def scratch() -> str:
    return tempfile.mkdtemp(prefix="streamlens-stream-test-")


def write_files(target: str, frames: list[pd.DataFrame], schema: pa.Schema) -> None:
    """One Parquet file per frame, modification times in list order."""
    os.makedirs(target, exist_ok=True)
    for i, frame in enumerate(frames):
        path = os.path.join(target, f"{i:05d}.parquet")
        pq.write_table(pa.Table.from_pandas(frame, schema=schema, preserve_index=False), path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))


INTERACTION_ARROW = pa.schema([("user_a", pa.int64()), ("user_b", pa.int64()),
                               ("ts", pa.timestamp("us", tz="UTC")), ("interaction", pa.string()),
                               ("src_file", pa.string()), ("arrived_at", pa.timestamp("us", tz="UTC"))])
LINES_ARROW = pa.schema([("src_file", pa.string()), ("line_no", pa.int32()),
                         ("arrived_at", pa.timestamp("us", tz="UTC")), ("value", pa.string())])


def interaction_frame(rows, name, arrived):
    return pd.DataFrame([{"user_a": 1, "user_b": 2, "ts": T0 + dt.timedelta(seconds=s),
                          "interaction": code, "src_file": name, "arrived_at": arrived}
                         for s, code in rows])


def test_watermark_append_drops_very_late_rows(spark):
    # batches: one file per arrival hour; the last file only pushes the watermark on
    hours = [T0 + dt.timedelta(hours=h) for h in range(5)]
    files = [interaction_frame([(100, "RT"), (700, "MT")], "f0", hours[0]),
             interaction_frame([(4000, "RT"), (650, "RT")], "f1", hours[1]),
             interaction_frame([(1300, "RT"), (3500, "RE")], "f2", hours[2]),
             interaction_frame([(5000, "MT"), (3610, "MT"), (100, "RE")], "f3", hours[3]),
             interaction_frame([(90000, "RT")], "f4", hours[4])]
    src, work = scratch(), scratch()
    write_files(src, files, INTERACTION_ARROW)
    stream = (spark.readStream.schema(SCHEMAS["interactions"]).option("maxFilesPerTrigger", "1")
              .parquet(src))
    run_until_done(sinks.to_batch_folders(interactions.late_counts_stream(stream),
                                          f"{work}/out", f"{work}/cp", output_mode="append"))
    streamed = {(r["window_start"], r["interaction"]): r["n"]
                for r in sinks.read_batches(spark, f"{work}/out").collect()}
    table = spark.read.schema(SCHEMAS["interactions"]).parquet(src)
    kept = {(r["window_start"], r["interaction"]): r["n"]
            for r in interactions.late_interaction_counts_append(table).collect()}
    complete = {(r["window_start"], r["interaction"]): r["n"]
                for r in interactions.late_interaction_counts_complete(table).collect()}
    # append mode holds back the last window, which the watermark never passes
    last = max(w for w, _ in kept)
    assert all(w != last for w, _ in streamed)
    for key, n in streamed.items():
        assert kept.get(key, 0) <= n <= complete[key]
    # the row 59 minutes behind the watermark is dropped by the stream and the table form
    first_window = min(w for w, _ in complete)
    assert (first_window, "RE") in complete
    assert (first_window, "RE") not in streamed and (first_window, "RE") not in kept
    # the batch's own watermark also drops rows Spark still accepts one batch later
    assert sum(kept.values()) < sum(complete.values())


def test_running_word_count_resumes_from_checkpoint(spark):
    src, work = scratch(), scratch()
    frame = pd.DataFrame([{"src_file": "a", "line_no": 1, "arrived_at": T0, "value": "a a b"}])
    write_files(src, [frame], LINES_ARROW)
    schema = SCHEMAS["text_lines"]

    def run():
        stream = spark.readStream.schema(schema).parquet(src)
        return run_until_done(words.start_running_word_count(stream, f"{work}/h", f"{work}/cp"))

    first = run()
    counts = {r["word"]: r["n"] for r in sinks.read_latest_per_key(spark, f"{work}/h", ["word"]).collect()}
    assert counts == {"a": 2, "b": 1}
    path = os.path.join(src, "00001.parquet")
    pq.write_table(pa.Table.from_pandas(frame, schema=LINES_ARROW, preserve_index=False), path)
    second = run()
    counts = {r["word"]: r["n"] for r in sinks.read_latest_per_key(spark, f"{work}/h", ["word"]).collect()}
    assert counts == {"a": 4, "b": 2}
    assert first.query_id == second.query_id and first.run_id != second.run_id


def test_restartable_word_count_two_runs_equal_one(spark):
    src, work = scratch(), scratch()
    frames = [pd.DataFrame([{"src_file": f"f{i}", "line_no": j, "arrived_at": T0,
                             "value": f"w{i} w{j}  x"} for j in range(3)]) for i in range(4)]
    write_files(src, frames, LINES_ARROW)
    counts, first, second = words.restartable_word_count(spark, src, work, first_run_files=2)
    got = {r["word"]: r["n"] for r in counts.collect()}
    want = {}
    for frame in frames:
        for value in frame["value"]:
            for w in value.split(" "):
                want[w] = want.get(w, 0) + 1
    assert got == want
    assert first["query_id"] == second.query_id


def test_restartable_word_count_keeps_no_more_state_parts_than_cores(spark):
    src, work = scratch(), scratch()
    frames = [pd.DataFrame([{"src_file": f"f{i}", "line_no": 1, "arrived_at": T0, "value": "a b"}]) for i in range(2)]
    write_files(src, frames, LINES_ARROW)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        counts, _first, _second = words.restartable_word_count(spark, src, work, first_run_files=1)
        assert {r["word"]: r["n"] for r in counts.collect()} == {"a": 2, "b": 2}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    parts = [p for p in os.listdir(f"{work}/checkpoint/state/0") if p.isdigit()]
    assert 0 < len(parts) <= spark.sparkContext.defaultParallelism


def test_csv_interactions_are_valid_or_quarantined(spark):
    src, work = scratch(), scratch()
    landed = "2031-03-02T01:00:00.000000Z"
    times = ["2031-03-02T00:00:00.000001Z", "2031-03-02T02:00:00.000001+02:00", "2031-03-02", "2031", "2031-02-30T00:00:00.000000Z", "", '""']
    with open(f"{src}/a.csv", "w") as out:
        out.writelines(f"{i},1,{t},RT,f,{landed}\n" for i, t in enumerate(times))
        out.write(f"90,1,{times[0]}, RT,f,{landed}\n")
    stream = stream_csv_files(spark, src, SCHEMAS["interactions"])
    run_until_done(stream.writeStream.option("checkpointLocation", f"{work}/cp")
                   .foreachBatch(lambda df, bid: interactions.ingest_batch(df, f"{work}/rows", bid)))
    valid, rest = (interactions.read_ingested(spark, f"{work}/rows", k).collect() for k in ("valid", "quarantine"))
    assert sorted((r["user_a"], r["ts"].microsecond, r["ts"] == valid[0]["ts"]) for r in valid) == [(0, 1, True), (1, 1, True)]
    assert sorted((r["user_a"], r["ts"] is None, r["interaction"]) for r in rest) == [(i, True, "RT") for i in range(2, 7)] + [(90, False, " RT")]
    assert all(r["arrived_at"] is not None for r in [*valid, *rest])


def test_retried_batch_replaces_its_rows(spark):
    work = scratch()
    df = spark.createDataFrame([(1, "a")], "k int, v string")
    sinks.write_batch(df, work, 0)
    sinks.write_batch(df, work, 0)
    sinks.write_batch(spark.createDataFrame([(1, "b")], "k int, v string"), work, 1)
    assert sinks.read_batches(spark, work).count() == 2
    assert [r["v"] for r in sinks.read_latest_per_key(spark, work, ["k"]).collect()] == ["b"]


def test_ingest_laws_on_odd_tables(spark):
    path = folder("odd")
    parsed, rejects = access_logs.ingest_to_tables(spark, path)
    assert parsed.count() + rejects.count() == read_table(spark, path, "access_log").count()
    valid = interactions.run_interaction_ingest(spark, path)
    raw = read_table(spark, path, "interactions")
    assert valid.count() == raw.where(interactions.is_valid(raw)).count()


def test_order_upsert_stores_replayed_orders_once(spark):
    src, work = scratch(), scratch()
    arrow = pa.schema([("order_time", pa.string()), ("order_id", pa.int64()), ("customer_id", pa.int64()),
                       ("qty", pa.int32()), ("price", pa.float32()), ("side", pa.string())])
    batch = pd.DataFrame([{"order_time": "3/2/2031 9:05:01", "order_id": 1, "customer_id": 5,
                           "qty": 2, "price": 1.5, "side": " Buy"},
                          {"order_time": "3/2/2031 9:05:01", "order_id": 1, "customer_id": 5,
                           "qty": 2, "price": 1.5, "side": " Buy"},
                          {"order_time": "bad", "order_id": 2, "customer_id": 5,
                           "qty": 2, "price": 1.5, "side": "sell"}])
    write_files(src, [batch, batch], arrow)
    stream = (spark.readStream.schema(SCHEMAS["trade_orders"]).option("maxFilesPerTrigger", "1")
              .parquet(src))
    run_until_done(stream.writeStream.option("checkpointLocation", f"{work}/cp").foreachBatch(
        lambda df, bid: orders.upsert_batch(df, f"{work}/t", f"{work}/q", bid)))
    stored = sinks.read_batches(spark, f"{work}/t", orders.TABLE_SCHEMA).collect()
    assert [(r["order_id"], r["side"]) for r in stored] == [(1, "buy")]
    assert sinks.read_batches(spark, f"{work}/q").count() == 2


def test_replay_one_file_per_batch_matches_backfill_table(spark):
    src, work = scratch(), scratch()
    frames = [interaction_frame([(i, "RT")] * (i + 1), f"f{i}", T0 + dt.timedelta(hours=i))
              for i in range(4)]
    write_files(src, frames, INTERACTION_ARROW)
    summary = interactions.replay_files(spark, src, SCHEMAS["interactions"], f"{work}/r", f"{work}/cp")
    assert summary.batches == 4
    table = interactions.interaction_backfill(spark.read.schema(SCHEMAS["interactions"]).parquet(src))
    report = sinks.read_batches(spark, f"{work}/r").select(*table.columns)
    assert sorted(report.collect()) == sorted(table.collect())
    # After a restart the running total goes on from the last report.
    assert interactions.BackfillReport(f"{work}/r").total_after(spark, 3) == table.agg(F.sum("rows")).first()[0]


def test_replay_knows_the_running_total_without_reading_its_reports(spark):
    report = interactions.BackfillReport(f"{scratch()}/r")
    for i, rows in enumerate([3, 4]):
        frame = interaction_frame([(1, "RT")] * rows, f"f{i}", T0)
        report(spark.createDataFrame(frame, SCHEMAS["interactions"]), i)
        assert report.totals == {i: [3, 7][i]}


def test_csv_stream_with_declared_schema(spark):
    src, work = scratch(), scratch()
    with open(os.path.join(src, "a.csv"), "w") as fh:
        fh.write("1,2,2031-03-02 00:00:01,RT\nx,3,2031-03-02 00:00:02,MT\n")
    stream = stream_csv_files(spark, src, "user_a bigint, user_b bigint, ts timestamp, interaction string")
    run_until_done(sinks.to_parquet(stream, f"{work}/out", f"{work}/cp"))
    rows = sorted(spark.read.parquet(f"{work}/out").collect(), key=lambda r: r["user_b"])
    assert [(r["user_a"], r["interaction"]) for r in rows] == [(1, "RT"), (None, "MT")]


def test_shard_stream_reads_from_oldest_and_resumes(spark):
    shards, work = scratch(), scratch()

    def write(records):
        for shard, recs in records.items():
            with open(os.path.join(shards, f"{shard}.jsonl"), "a") as fh:
                for seq, data in recs:
                    fh.write(json.dumps({"seq": seq, "arrival": 1900000000000 + seq, "key": "k",
                                         "data": data}) + "\n")

    # made-up payloads for the test, one of them not valid UTF-8
    write({"s0": [(1, "hello"), (2, "\xff\xfe")], "s1": [(5, "world")]})

    def run():
        stream = shard_stream(spark, "streamlens.sources.shards:json_lines_client",
                              start="trim_horizon", folder=shards)
        from streamlens.plans.shard_records import decode_shard_records
        return run_until_done(sinks.to_batch_folders(decode_shard_records(stream), f"{work}/o",
                                                     f"{work}/cp"))

    run()
    write({"s1": [(6, "again")]})
    run()
    got = sorted((r["shard_id"], r["sequence_number"], r["payload"])
                 for r in sinks.read_batches(spark, f"{work}/o").collect())
    assert got == [("s0", 1, "hello"), ("s1", 5, "world"), ("s1", 6, "again")]


def test_live_view_publishes_latest_closed_window(spark):
    src, work = scratch(), scratch()
    arrow = pa.schema([("received_at", pa.timestamp("us", tz="UTC")), ("tag", pa.string())])
    rows = [(0, "#b"), (30, "#a"), (40, "#b"), (700, "#c"), (5000, "#z")]
    frame = pd.DataFrame([{"received_at": T0 + dt.timedelta(seconds=s), "tag": t} for s, t in rows])
    write_files(src, [frame.iloc[:4], frame.iloc[4:]], arrow)
    stream = (spark.readStream.schema("received_at timestamp, tag string")
              .option("maxFilesPerTrigger", "1").parquet(src))
    run_until_done(start_live_view(stream, "test_live_tags", f"{work}/v", f"{work}/cp"))
    view = spark.table("global_temp.test_live_tags").collect()
    assert [(r["rank"], r["tag"], r["n"]) for r in view] == [(1, "#c", 1)]
    assert view[0]["window_start"].replace(tzinfo=UTC) == T0 + dt.timedelta(seconds=600)


def test_idle_state_stream_matches_table_form(spark):
    from streamlens.streaming.state import idle_state_stream
    import random
    rng = random.Random(5)
    frames = []
    for hour in range(12):
        rows = [(hour * 3600 + rng.randrange(0, 3600), rng.choice([1, 2, 3]))
                for _ in range(rng.choice([0, 2, 4]))]
        frames.append(pd.DataFrame([{"user_a": u, "user_b": 9, "ts": T0 + dt.timedelta(seconds=s),
                                     "interaction": "RT", "src_file": f"f{hour}",
                                     "arrived_at": T0 + dt.timedelta(hours=hour)} for s, u in rows],
                                   columns=["user_a", "user_b", "ts", "interaction", "src_file",
                                            "arrived_at"]))
    # two far-future files: the first moves the watermark, the second fires the timers
    for k in (1, 2):
        frames.append(interaction_frame([(86400 * 10 * k, "RT")], f"late{k}", T0 + dt.timedelta(days=k)))
        frames[-1]["user_a"] = 99
    frames = [f for f in frames if len(f)]
    src, work = scratch(), scratch()
    write_files(src, frames, INTERACTION_ARROW)
    stream = (spark.readStream.schema(SCHEMAS["interactions"]).option("maxFilesPerTrigger", "1")
              .parquet(src))
    run_until_done(sinks.to_batch_folders(idle_state_stream(stream), f"{work}/o", f"{work}/cp"))
    streamed = {(r["bucket_start"], r["user_id"], r["n"])
                for r in sinks.read_batches(spark, f"{work}/o").collect() if r["user_id"] != 99}
    table = spark.read.schema(SCHEMAS["interactions"]).parquet(src).where(F.col("user_a") != 99)
    expected = {(r["bucket_start"], r["user_id"], r["n"])
                for r in interactions.user_idle_state(table).collect()}
    last = max(b for b, _, _ in expected)
    # the table form stops at its last hour; the stream goes on until eviction
    assert {e for e in streamed if e[0] <= last} == expected
    assert all(b <= last + dt.timedelta(hours=2) for b, _, _ in streamed)


def test_trending_stream_ranks_each_closed_window(spark):
    from streamlens.streaming.live_view import start_trending
    src, work = scratch(), scratch()
    arrow = pa.schema([("received_at", pa.timestamp("us", tz="UTC")), ("tag", pa.string())])
    rows = [(0, "#b"), (30, "#a"), (40, "#b"), (650, "#c"), (660, "#a"), (5000, "#z")]
    frame = pd.DataFrame([{"received_at": T0 + dt.timedelta(seconds=s), "tag": t} for s, t in rows])
    write_files(src, [frame.iloc[:5], frame.iloc[5:]], arrow)
    stream = (spark.readStream.schema("received_at timestamp, tag string")
              .option("maxFilesPerTrigger", "1").parquet(src))
    run_until_done(start_trending(stream, f"{work}/out", f"{work}/cp", k=1))
    got = sorted((r["window_start"].replace(tzinfo=UTC), r["rank"], r["tag"], r["n"])
                 for r in sinks.read_batches(spark, f"{work}/out").collect())
    # 20-minute windows every 10 minutes closed by the watermark; ties go to the smaller tag
    assert got == [(T0 - dt.timedelta(minutes=10), 1, "#b", 2), (T0, 1, "#a", 2),
                   (T0 + dt.timedelta(minutes=10), 1, "#a", 1)]


LOG_ARROW = pa.schema([("log_file", pa.string()), ("line_no", pa.int32()),
                       ("arrived_at", pa.timestamp("us", tz="UTC")), ("line", pa.string())])


def test_access_log_ingest_resumes_without_loss_or_copies(spark):
    # made-up log lines for the test, one deliberately truncated
    good = '10.0.0.{i} - - [02/Mar/2031:0{h}:00:00 +0000] "GET /x HTTP/1.1" 200 {i}'
    files = [pd.DataFrame([{"log_file": f"l{k}", "line_no": i, "arrived_at": T0,
                            "line": good.format(i=i, h=k) if i else "10.0.0.1 - - [02/Mar"}
                           for i in range(3)]) for k in range(2)]
    src, work = scratch(), scratch()
    write_files(src, files[:1], LOG_ARROW)

    def run():
        stream = spark.readStream.schema(SCHEMAS["access_log"]).parquet(src)
        return run_until_done(access_logs.start_ingest(stream, f"{work}/p", f"{work}/r", f"{work}/cp"))

    run()
    path = os.path.join(src, "00001.parquet")
    pq.write_table(pa.Table.from_pandas(files[1], schema=LOG_ARROW, preserve_index=False), path)
    run()
    run()
    parsed = sorted((r["log_file"], r["line_no"]) for r in sinks.read_batches(spark, f"{work}/p").collect())
    rejects = sorted((r["log_file"], r["line_no"]) for r in sinks.read_batches(spark, f"{work}/r").collect())
    assert parsed == [("l0", 1), ("l0", 2), ("l1", 1), ("l1", 2)]
    assert rejects == [("l0", 0), ("l1", 0)]


def test_late_dropping_stream_follows_the_batch_watermark_rule(spark):
    from streamlens.streaming.state import late_dropping_window_counts
    hours = [T0 + dt.timedelta(hours=h) for h in range(6)]
    files = [interaction_frame([(100, "RT"), (700, "MT")], "f0", hours[0]),
             interaction_frame([(4000, "RT"), (650, "RT")], "f1", hours[1]),
             interaction_frame([(1300, "RT"), (3500, "RE")], "f2", hours[2]),
             interaction_frame([(5000, "MT"), (3610, "MT"), (100, "RE")], "f3", hours[3]),
             interaction_frame([(90000, "RT")], "f4", hours[4]),
             interaction_frame([(180000, "RT")], "f5", hours[5])]
    files[2].loc[0, "interaction"] = None
    src, work = scratch(), scratch()
    write_files(src, files, INTERACTION_ARROW)
    stream = (spark.readStream.schema(SCHEMAS["interactions"]).option("maxFilesPerTrigger", "1")
              .parquet(src))
    run_until_done(sinks.to_batch_folders(late_dropping_window_counts(stream),
                                          f"{work}/out", f"{work}/cp"))
    streamed = {(r["window_start"], r["interaction"], r["n"])
                for r in sinks.read_batches(spark, f"{work}/out").collect()}
    table = spark.read.schema(SCHEMAS["interactions"]).parquet(src)
    expected = {(r["window_start"], r["interaction"], r["n"])
                for r in interactions.late_interaction_counts_append(table).collect()}
    # only the window of the last row is still open when the input ends
    last = max(w for w, _, _ in expected)
    assert streamed == {e for e in expected if e[0] != last}


class HeldState:
    """The state of one group, held in memory, with a watermark set by the test."""

    def __init__(self) -> None:
        self.get, self.timer, self.watermark = None, None, 0

    @property
    def exists(self) -> bool:
        return self.get is not None

    def getCurrentWatermarkMs(self) -> int:
        return self.watermark

    def update(self, value: tuple) -> None:
        self.get = value

    def remove(self) -> None:
        self.get = None

    def setTimeoutTimestamp(self, timer: int) -> None:
        self.timer = timer


def test_one_call_serves_every_idle_state_key_of_a_group():
    update, state = make_idle_state_updater(3600, 3), HeldState()
    counts = pd.DataFrame({"user_id": [1, 2, 2], "bucket": [0, 0, 1], "n": [5, 1, 2]})
    assert list(update((0,), iter([counts]), state)) == []
    assert state.timer == 3600_000
    closed = []
    for hour in range(1, 7):
        state.watermark = hour * 3600_000
        closed += [tuple(r) for frame in update((0,), iter([]), state) for r in frame.to_numpy().tolist()]
        assert state.timer > state.watermark or not state.exists
    assert sorted(closed) == [(0, 1, 5), (0, 2, 1), (1, 1, 5), (1, 2, 3), (2, 1, 5), (2, 2, 3), (3, 2, 3)]
    assert not state.exists


def test_idle_state_keeps_loaded_modules_out_of_garbage_collection():
    freeze_loaded_modules.cache_clear()
    gc.unfreeze()
    update = make_idle_state_updater(3600, 3)
    try:
        assert list(update((0,), iter([]), HeldState())) == []
        frozen = gc.get_freeze_count()
        assert frozen > 0
        later = [[] for _ in range(1000)]
        assert list(update((1,), iter([]), HeldState())) == []
        assert gc.get_freeze_count() <= frozen and gc.is_tracked(later[0])
    finally:
        gc.unfreeze()
