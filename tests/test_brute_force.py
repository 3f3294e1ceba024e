"""Jobs without a SQL statement of their result, checked against plain-Python versions of their rules."""

from __future__ import annotations

import json
import math
import re
from collections import Counter

import pandas as pd
import pytest

from streamlens.plans import access_logs, exports, interactions, numbers, user_functions, words
from tests.conftest import folder

ASCII_WS = re.compile(r"[ \t\n\r\x0b\x0c]+")
INT = re.compile(r"[+-]?[0-9]+")


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def path(request):
    return folder(request.param)


def table(path, name):
    return pd.read_parquet(f"{path}/{name}.parquet")


def hour_of(ts):
    return pd.Timestamp(ts).floor("h").tz_convert(None).to_pydatetime()


def naive(ts):
    return pd.Timestamp(ts).tz_localize(None).to_pydatetime() if pd.Timestamp(ts).tzinfo is None \
        else pd.Timestamp(ts).tz_convert(None).to_pydatetime()


def message_texts(path):
    out = []
    for r in table(path, "messages").itertuples():
        try:
            j = json.loads(r.payload)
        except (ValueError, TypeError):
            continue
        if isinstance(j, dict) and isinstance(j.get("text"), str):
            out.append((r.seq, r.received_at, j["text"]))
    return out


def test_line_tokens(spark, path):
    want = sorted((r.src_file, r.line_no, i + 1, t)
                  for r in table(path, "text_lines").itertuples()
                  for i, t in enumerate(re.findall(r"[^\s\u0085   -   "
                                                   r"  　\x1c-\x1f]+", r.value)))
    got = sorted(tuple(r) for r in words.run_line_tokens(spark, path).collect())
    assert got == want


def keyword_clean(token):
    return "".join(c for c in token if not (c.isspace() or c in '!"#$%&(~' or 0x29 <= ord(c) <= 0x5F))


def test_top_keywords(spark, path):
    counts = Counter()
    for r in table(path, "text_lines").itertuples():
        for tok in r.value.lower().strip().split(" "):
            if len(tok) > 3:
                kw = keyword_clean(tok)
                if kw:
                    counts[(hour_of(r.arrived_at), kw)] += 1
    by_hour = {}
    for (h, kw), n in counts.items():
        by_hour.setdefault(h, []).append((-n, kw))
    want = sorted((h, i + 1, kw, -negn) for h, items in by_hour.items()
                  for i, (negn, kw) in enumerate(sorted(items)[:250]))
    got = sorted((naive(r["bucket_start"]), r["rank"], r["keyword"], r["n"])
                 for r in words.run_top_keywords(spark, path).collect())
    assert got == want


def test_value_square_pairs(spark, path):
    want = []
    for r in table(path, "number_lines").itertuples():
        for i, tok in enumerate(t for t in ASCII_WS.split(r.value) if t):
            if INT.fullmatch(tok) and -2**63 <= int(tok) < 2**63:
                want.append((r.src_file, r.line_no, i + 1, (int(tok), int(tok) ** 2)))
    got = [(r["src_file"], r["line_no"], r["pos"], tuple(int(x) for x in r["pair"]))
           for r in numbers.run_value_square_pairs(spark, path).collect()]
    assert sorted(got) == sorted(want)


def test_approx_size_quantiles_rank_bounds(spark, path):
    parsed = access_logs.requests(spark, path).select("response_code", "content_size").toPandas()
    for r in access_logs.run_approx_size_quantiles(spark, path).collect():
        sizes = sorted(parsed[(parsed.response_code == r["response_code"])
                              & parsed.content_size.notna()].content_size.astype("int64"))
        n = len(sizes)
        assert r["n_sizes"] == n
        for q, value in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            ranks = [i + 1 for i, v in enumerate(sizes) if v == value]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_approx_distinct_within_five_percent(spark, path):
    parsed = access_logs.requests(spark, path).select("ts", "ip").toPandas()
    exact = parsed.groupby(parsed.ts.dt.floor("D")).ip.nunique()
    got = {pd.Timestamp(r["day_start"]): r["distinct_ips"]
           for r in access_logs.run_approx_distinct_ips_per_day(spark, path).collect()}
    assert len(got) == len(exact)
    for day, n in exact.items():
        assert abs(got[pd.Timestamp(day).tz_localize(None)] - n) <= 0.05 * n
    rows = table(path, "interactions").dropna(subset=["ts", "user_a"])
    exact = rows.groupby(rows.ts.dt.floor("h")).user_a.nunique()
    got = {pd.Timestamp(r["window_start"]): r["users_est"]
           for r in interactions.run_approx_distinct_users_per_window(spark, path).collect()}
    assert len(got) == len(exact)
    for hour, n in exact.items():
        assert abs(got[pd.Timestamp(hour).tz_localize(None)] - n) <= 0.05 * n


def test_table_export_is_a_sub_multiset(spark, path):
    trips = table(path, "trips")
    rows = exports.run_table_export(spark, path).collect()
    assert len(rows) == min(300, len(trips))
    pool = Counter(tuple(None if pd.isna(v) else v for v in r) for r in trips.itertuples(index=False))
    for r in rows:
        rec = json.loads(r["record"])
        key = (rec["pickup_timestamp"], rec.get("vendor_id"), rec.get("rate_code"), rec.get("payment_type"))
        assert pool[key] > 0
        pool[key] -= 1
        assert r["partition_key"] == (rec.get("vendor_id") or "unknown")


def test_partition_writer_exports_every_parsed_row(spark, path):
    published = exports.run_partition_writer_export(spark, path)
    assert published.count() == access_logs.requests(spark, path).count()


def test_user_functions(spark, path):
    lines = table(path, "text_lines")
    got = sorted(tuple(r) for r in user_functions.run_user_function_map(spark, path).collect())
    assert got == sorted((r.src_file, r.line_no, len(r.value.split()))
                         for r in lines.itertuples() if r.value.strip())
    got = sorted(tuple(r) for r in user_functions.run_user_function_rows(spark, path).collect())
    assert got == sorted((r.src_file, r.line_no, i, w) for r in lines.itertuples()
                         for i, w in enumerate(r.value.split(), start=1) if len(w) > 3)
    gcds = {}
    for r in table(path, "number_lines").itertuples():
        for tok in ASCII_WS.split(r.value):
            if INT.fullmatch(tok) and -2**63 <= int(tok) < 2**63:
                gcds[r.src_file] = math.gcd(gcds.get(r.src_file, 0), int(tok))
    got = {r["src_file"]: r["gcd"] for r in user_functions.run_user_function_fold(spark, path).collect()}
    assert got == gcds


def test_batch_transforms(spark, path):
    lines = table(path, "text_lines")
    tokens = [t for v in lines.value for t in v.split(" ")]
    totals = user_functions.run_batch_transform(spark, path).collect()
    assert sum(r["tokens"] for r in totals) == len(tokens)
    shared = {r["word"] for r in user_functions.run_paired_batch_transform(spark, path).collect()}
    broker = table(path, "broker_records")
    broker_words = set()
    for r in broker[broker.topic == "text-lines"].itertuples():
        if r.value is None:
            continue
        try:
            broker_words |= set(bytes(r.value).decode("utf-8").split(" "))
        except UnicodeDecodeError:
            continue
    assert shared == (set(tokens) & broker_words) - {""}


def test_unicode_lower_matches_python_on_the_inputs(spark, path):
    values = list(table(path, "text_lines").value[:200])
    df = spark.createDataFrame([(v,) for v in values], "v string")
    from pyspark.sql import functions as F
    got = [r[0] for r in df.select(F.lower("v")).collect()]
    assert got == [v.lower() for v in values]
