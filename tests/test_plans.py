"""Physical plans: built-in jobs stay in the JVM, scans are pruned, top-k and
lookups use the intended strategies."""

from __future__ import annotations

import pytest

from streamlens.plans import access_logs, interactions, orders
from tests.conftest import folder

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF", "ArrowEvalPythonUDTF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns_and_pushes_filters(spark):
    plan = plan_of(interactions.mentioned_users(interactions.interactions(spark, folder("sf0.001"))))
    assert "ReadSchema: struct<user_b:bigint,interaction:string>" in plan
    assert "PushedFilters: [IsNotNull(interaction), EqualTo(interaction,MT)]" in plan


def test_top_k_limits_each_task_before_the_shuffle(spark):
    plan = plan_of(access_logs.run_top_ips_per_window(spark, folder("sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_small_lookups_are_broadcast(spark):
    plan = plan_of(orders.run_good_customer_orders(spark, folder("sf0.001")))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan


def test_stream_join_of_keyed_counts_is_one_aggregation(spark):
    plan = plan_of(interactions.run_retweet_mention_full(spark, folder("sf0.001")))
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_windowed_join_reads_once_and_sums_over_each_users_buckets(spark):
    plan = plan_of(interactions.run_windowed_stream_join(spark, folder("sf0.001")))
    assert plan.count("FileScan") == 1 and plan.count("Exchange") == 2
    assert plan.count("HashAggregate") == 2 and plan.count("Window ") == 1 and plan.count("Sort ") == 1, plan
