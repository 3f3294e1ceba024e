"""Results do not depend on the session time zone."""

from __future__ import annotations

import pytest

from streamlens.plans import access_logs, interactions, orders, words
from tests.conftest import folder, spark_rows

JOBS = [access_logs.run_ip_traffic, access_logs.run_approx_distinct_ips_per_day,
        interactions.run_late_interaction_counts_append, interactions.run_user_idle_state,
        orders.run_order_sides_cogroup, orders.run_good_customer_window_orders,
        words.run_sql_word_totals]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_same_result_in_another_session_zone(spark, job):
    utc = spark_rows(job(spark, folder("odd")))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        shifted = spark_rows(job(spark, folder("odd")))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert shifted == utc
