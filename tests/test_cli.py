"""The command line lists the jobs and runs one to Parquet."""

from __future__ import annotations

from streamlens.__main__ import jobs, main
from tests.conftest import folder


def test_jobs_are_discovered_from_the_plans():
    names = jobs()
    assert {"ip_traffic", "word_ranking", "vector_sum", "order_ingest"} <= set(names)
    assert all(callable(fn) for fn in names.values())


def test_run_writes_the_result(spark, tmp_path):
    out = str(tmp_path / "out")
    assert main(["run", "bucket_line_counts", folder("sf0.001"), out]) == 0
    assert spark.read.parquet(out).count() > 0
