"""Small cases whose answers are derived by hand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from streamlens.functions.numbers import residue
from streamlens.plans import numbers, orders, vectors

UTC = dt.timezone.utc
T0 = dt.datetime(2031, 3, 2, tzinfo=UTC)


def test_vector_sum_adds_the_initial_vector_once(spark):
    df = spark.createDataFrame([(i, [float(x)] * 3, 0) for i, x in enumerate([1, 2, 3])] + [(9, None, 0)],
                               "vec_id long, embedding array<float>, label int").repartition(3)
    got = sorted((r["pos"], r["total"]) for r in vectors.vector_sum(df, [1.0, 2.0, 3.0], 3).collect())
    assert got == [(1, 7.0), (2, 8.0), (3, 9.0)]


def test_vector_sum_skips_wrong_lengths_and_counts_null_elements_as_zero(spark):
    df = spark.createDataFrame([(1, [1.0, None], 0), (2, [5.0], 0)], "vec_id long, embedding array<float>, label int")
    got = sorted((r["pos"], r["total"]) for r in vectors.vector_sum(df, [0.0, 0.0], 2).collect())
    assert got == [(1, 1.0), (2, 0.0)]


def test_largest_tuple_compares_field_by_field(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (1, "c"), (2, "d"), (1, "e"), (3, "f")], "k int, v string")
    best = df.agg(F.max(F.struct("k", "v")).alias("m")).first()["m"]
    assert (best["k"], best["v"]) == (3, "f")


def test_residues_of_one_to_a_thousand(spark):
    df = spark.range(1, 1001).select(residue("id").alias("r")).groupBy("r").count()
    assert sorted((r["r"], r["count"]) for r in df.collect()) == [(r, 100) for r in range(10)]


def test_good_customer_orders_keep_even_ids(spark):
    flags = spark.createDataFrame([(i, i % 2 == 0) for i in range(10)] + [(10, None)],
                                  "customer_id long, is_good boolean")
    orders_df = spark.createDataFrame([("3/2/2031 1:00:00", i, i, 1, 1.0, "buy") for i in range(11)],
                                      "order_time string, order_id long, customer_id long, qty int, "
                                      "price float, side string")
    got = sorted(r["customer_id"] for r in orders.good_customer_orders(orders_df, flags).collect())
    assert got == [0, 2, 4, 6, 8]


def test_fixed_values_join_every_hour_with_rows(spark):
    lines = spark.createDataFrame([("f", 1, T0, "1 2 3"), ("f", 2, T0 + dt.timedelta(hours=2), "4 x")],
                                  "src_file string, line_no int, arrived_at timestamp, value string")
    got = sorted((r["bucket_start"].hour, r["value"]) for r in numbers.bucket_values_with_fixed(lines).collect())
    assert got == [(0, 1), (0, 2), (0, 3), (0, 7), (0, 8), (0, 9), (2, 4), (2, 7), (2, 8), (2, 9)]
    assert [int(r["total"]) for r in numbers.sum_of_squares(
        lines.withColumn("arrived_at", F.lit(T0))).collect()] == [30]


def test_distinct_counts_exact_by_default_and_sketched_on_request(spark):
    from streamlens.operators.sketches import distinct_per_window
    rows = [(T0 + dt.timedelta(seconds=i % 3000), i % 20000) for i in range(60000)] + [(None, 1), (T0, None)]
    df = spark.createDataFrame(rows, "ts timestamp, k long")
    exact = distinct_per_window(df, "ts", 3600, "k", "w", "n").first()["n"]
    assert exact == 20000
    sketched = distinct_per_window(df, "ts", 3600, "k", "w", "n", rsd=0.02).first()["n"]
    assert abs(sketched - 20000) <= 0.1 * 20000


def test_fold_by_key_with_a_hot_key_over_many_partitions(spark):
    import math
    from streamlens.operators.udfs import fold_by_key
    rows = [("hot", 6 * (i % 50 + 1)) for i in range(30000)] + [("cold", 10), ("cold", 15), ("none", None)]
    df = spark.createDataFrame(rows, "k string, x long").repartition(16)
    got = {r["k"]: r["g"] for r in fold_by_key(df, "k", "x", math.gcd, "bigint", "g").collect()}
    assert got == {"hot": 6, "cold": 5}


def test_user_functions_see_integers_and_none(spark):
    from streamlens.operators.udfs import flat_map_rows, map_column
    df = spark.createDataFrame([(1, 5), (2, None)], "id long, x long")
    mapped = map_column(df, lambda v: "none" if v is None else type(v).__name__, "x", "t", "string")
    assert sorted((r["id"], r["t"]) for r in mapped.collect()) == [(1, "int"), (2, "none")]
    rows = flat_map_rows(df, lambda r: [{"id": r["id"], "t": repr(r["x"])}], "id long, t string")
    assert sorted((r["id"], r["t"]) for r in rows.collect()) == [(1, "5"), (2, "None")]
