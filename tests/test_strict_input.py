"""Strict parsing, exact integers, tables stored as folders and refused records.  All rows are made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from streamlens.functions.logs import parse_access_log
from streamlens.functions.records import parse_actions
from streamlens.functions.text import simple_lower
from streamlens.operators.udfs import flat_map_rows, fold_by_key, map_column
from streamlens.plans import interactions, words
from streamlens.sources.tables import read_table
from streamlens.streaming.publish import put_all_records

from .conftest import folder, spark_rows

BIG = 2 ** 53 + 1


def test_log_lines_with_a_trailing_line_break_do_not_parse(spark):
    line = '1.2.3.4 - - [02/Mar/2031:00:00:01 +0000] "GET / HTTP/1.1" 200 12'
    rows = spark.createDataFrame([(line,), (line + "\n",), (line + "\r",)], "line string")
    assert [r["parsed"] for r in parse_access_log(rows).collect()] == [True, False, False]


def test_actions_are_strings(spark):
    rows = spark.createDataFrame([('{"action": "go"}',), ('{"action": 5}',), ("{'action': 'q'}",)], "line string")
    assert [r["action"] for r in parse_actions(rows).collect()] == ["go", None, None]


def test_simple_lower_case(spark):
    row = spark.range(1).select(simple_lower(F.lit("ΟΔΟΣ İA É"))).first()
    assert row[0] == "οδοσ ia é"


def test_user_functions_keep_large_integers(spark):
    rows = spark.createDataFrame([(BIG, BIG), (None, None), (BIG, 1)], "k bigint, v bigint").coalesce(1)
    mapped = map_column(rows, lambda v: v, "v", "w", "bigint").collect()
    assert {r["w"] for r in mapped} == {BIG, None, 1}
    flat = flat_map_rows(rows, lambda r: [{"x": str(r["v"])}], "x string").collect()
    assert {r["x"] for r in flat} == {str(BIG), "None", "1"}
    keyless = rows.union(spark.createDataFrame([(None, 3)], "k bigint, v bigint")).coalesce(1)
    folded = fold_by_key(keyless, "k", "v", lambda a, b: a + b, "bigint").collect()
    assert {(r["k"], r["v"]) for r in folded} == {(BIG, BIG + 1), (None, 3)}


def test_streams_read_tables_stored_as_folders(spark, tmp_path):
    for name in ("text_lines", "interactions", "watchlist"):
        read_table(spark, folder("odd"), name).repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    for job in (words.run_word_count, interactions.run_watchlist_activity, interactions.run_interaction_fanout):
        assert spark_rows(job(spark, str(tmp_path))) == spark_rows(job(spark, folder("odd")))


def test_refused_records_are_sent_again():
    class Service:
        def __init__(self):
            self.taken, self.calls = [], 0

        def put_records(self, StreamName, Records):
            self.calls += 1
            refused = [self.calls == 1 and i % 2 == 1 for i in range(len(Records))]
            self.taken += [r["Data"] for r, no in zip(Records, refused) if not no]
            return {"Records": [{"ErrorCode": "Throttled"} if no else {} for no in refused]}

    service = Service()
    put_all_records(service, "s", [(str(i), "k") for i in range(5)], wait_s=0)
    assert sorted(service.taken) == [b"0", b"1", b"2", b"3", b"4"] and service.calls == 2
