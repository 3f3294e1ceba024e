"""Readers and sinks: text, CSV, collections, external tables, arrival times,
console, text folders per group, processing-time triggers and published views."""

from __future__ import annotations

import os
import time

from pyspark.sql import functions as F

from streamlens.sources.tables import (
    declare_external_table,
    scan_collection,
    scan_csv,
    scan_text,
    stream_text_files,
    with_arrival_time,
)
from streamlens.streaming import sinks
from streamlens.streaming.runner import run_every, run_until_done


def test_batch_readers(spark, tmp_path):
    (tmp_path / "a.txt").write_text("one line\n\ntwo  spaces\n")
    assert [r["value"] for r in scan_text(spark, str(tmp_path / "a.txt")).collect()] == [
        "one line", "", "two  spaces"]
    (tmp_path / "b.csv").write_text("1,x\nbad,y\n")
    rows = scan_csv(spark, str(tmp_path / "b.csv"), "id int, v string").collect()
    assert [(r["id"], r["v"]) for r in rows] == [(1, "x"), (None, "y")]
    assert scan_collection(spark, [(i,) for i in range(10)], "x int", 3).rdd.getNumPartitions() == 3


def test_external_table_over_existing_files(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.createDataFrame([(1, "a")], "k int, v string").write.parquet(path)
    table = declare_external_table(spark, "ext_test_table", path)
    assert [tuple(r) for r in table.collect()] == [(1, "a")]
    spark.sql("DROP TABLE ext_test_table")
    assert os.path.exists(path)


def test_text_stream_stamped_with_file_arrival(spark, tmp_path):
    src = tmp_path / "in"
    src.mkdir()
    (src / "f.txt").write_text("a b\nc\n")
    os.utime(src / "f.txt", (1_900_000_000, 1_900_000_000))
    stream = with_arrival_time(stream_text_files(spark, str(src)))
    out, cp = str(tmp_path / "out"), str(tmp_path / "cp")
    run_until_done(sinks.to_batch_folders(stream, out, cp))
    rows = sinks.read_batches(spark, out).collect()
    assert sorted(r["value"] for r in rows) == ["a b", "c"]
    assert {int(r["arrived_at"].timestamp()) for r in rows} == {1_900_000_000}


def test_console_sink_runs(spark, tmp_path):
    src = tmp_path / "in"
    src.mkdir()
    (src / "f.txt").write_text("x\n")
    summary = run_until_done(sinks.to_console(stream_text_files(spark, str(src)), num_rows=5)
                             .option("checkpointLocation", str(tmp_path / "cp")))
    assert summary.input_rows == 1


def test_text_folder_per_group(spark, tmp_path):
    df = spark.createDataFrame([(1, "a", 3), (1, "b", 1), (2, "a", 2)], "w long, ip string, n long")
    sinks.write_text_per_group(df, str(tmp_path / "t"), "w", F.format_string("%s %d", "ip", "n"))
    folders = sorted(p for p in os.listdir(tmp_path / "t") if p.startswith("w="))
    assert folders == ["w=1", "w=2"]
    lines = spark.read.text(str(tmp_path / "t" / "w=1")).collect()
    assert sorted(r["value"] for r in lines) == ["a 3", "b 1"]


def test_processing_time_trigger(spark, tmp_path):
    src = tmp_path / "in"
    src.mkdir()
    (src / "f.txt").write_text("x\ny\n")
    out = str(tmp_path / "out")
    query = run_every(sinks.to_batch_folders(stream_text_files(spark, str(src)), out,
                                             str(tmp_path / "cp")), "1 second")
    try:
        deadline = time.time() + 60
        while time.time() < deadline and not any(p.get("numInputRows") for p in query.recentProgress):
            time.sleep(0.5)
        query.processAllAvailable()
    finally:
        query.stop()
    assert sinks.read_batches(spark, out).count() == 2


def test_published_view_is_replaced(spark, tmp_path):
    first = spark.createDataFrame([(1,)], "x int")
    sinks.publish_view(first, str(tmp_path / "v1"), "test_view")
    sinks.publish_view(spark.createDataFrame([(2,), (3,)], "x int"), str(tmp_path / "v2"), "test_view")
    assert sorted(r["x"] for r in spark.table("global_temp.test_view").collect()) == [2, 3]


def test_external_table_never_replaces_a_table_owning_data(spark):
    import pytest
    spark.createDataFrame([(1,)], "x int").write.saveAsTable("owned_test_table")
    try:
        with pytest.raises(ValueError):
            declare_external_table(spark, "owned_test_table", "/nonexistent")
        assert spark.table("owned_test_table").count() == 1
    finally:
        spark.sql("DROP TABLE owned_test_table")
