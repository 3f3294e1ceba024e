"""Window alignment, rankings, running totals and idle eviction on small rows."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from streamlens.operators.ranking import top_k_per_group
from streamlens.operators.state import idle_evicting_counts
from streamlens.operators.windows import Agg, end_aligned_offset, sliding_aggregate
from streamlens.plans import interactions, words

UTC = dt.timezone.utc


def ts(seconds: int) -> dt.datetime:
    return dt.datetime(2031, 3, 2, tzinfo=UTC) + dt.timedelta(seconds=seconds)


BASE = int(dt.datetime(2031, 3, 2, tzinfo=UTC).timestamp())


def seconds_of(value: dt.datetime) -> int:
    return int(value.replace(tzinfo=UTC).timestamp()) - BASE


def test_end_and_start_aligned_window_counts(spark):
    # 2031-03-02 00:00 UTC is a multiple of 4 s since the epoch.
    df = spark.createDataFrame([(ts(s),) for s in range(12)], "ts timestamp")
    end = sliding_aggregate(df, "ts", 6, 4, [], [Agg("n", "count")], offset=end_aligned_offset(6, 4))
    got = sorted((seconds_of(r["window_end"]), r["n"]) for r in end.collect())
    assert got == [(4, 4), (8, 6), (12, 6), (16, 2)]
    start = sliding_aggregate(df, "ts", 6, 4, [], [Agg("n", "count")])
    got = sorted((seconds_of(r["window_end"]), r["n"]) for r in start.collect())
    assert got == [(2, 2), (6, 6), (10, 6), (14, 4)]


def test_sliding_aggregate_equals_brute_force(spark):
    rng = random.Random(7)
    rows = [(ts(rng.randrange(0, 20000)), rng.choice("abc"), rng.choice([None, 1, 5])) for _ in range(400)]
    rows += [(None, "a", 1)]
    df = spark.createDataFrame(rows, "ts timestamp, k string, v int")
    got = sliding_aggregate(df, "ts", 1800, 600, ["k"], [Agg("n", "count"), Agg("s", "sum", F.col("v"))])
    got = {(seconds_of(r["window_start"]), r["k"]): (r["n"], r["s"]) for r in got.collect()}
    want = {}
    for t, k, v in rows:
        if t is None:
            continue
        s = seconds_of(t)
        for start in range((s // 600 - 2) * 600, s + 1, 600):
            if start <= s < start + 1800:
                n, total = want.get((start, k), (0, None))
                want[(start, k)] = (n + 1, total if v is None else (total or 0) + v)
    assert got == want


def test_top_k_ties_break_by_key(spark):
    df = spark.createDataFrame([("w", "b", 2), ("w", "a", 2), ("w", "c", 1)], "g string, k string, n long")
    top = top_k_per_group(df, ["g"], [F.col("n").desc(), F.col("k").asc()], 1).collect()
    assert [(r["k"], r["rank"]) for r in top] == [("a", 1)]


def simulate_idle_state(rows, idle=3):
    """Process hourly buckets in order, as the stateful stream does."""
    hours = sorted({h for _, h in rows})
    counts = {}
    for user, h in rows:
        counts[(user, h)] = counts.get((user, h), 0) + 1
    state, last_seen, out = {}, {}, set()
    for h in range(hours[0], hours[-1] + 1):
        for user in {u for (u, hh) in counts if hh == h}:
            state[user] = state.get(user, 0) + counts[(user, h)]
            last_seen[user] = h
        for user in list(state):
            if last_seen[user] != h and h - last_seen[user] >= idle:
                del state[user]
        out |= {(h, user, n) for user, n in state.items()}
    return out


def test_idle_eviction_matches_simulation(spark):
    rng = random.Random(11)
    rows = [(rng.choice([1, 2, 3, 4]), rng.choice([0, 1, 2, 5, 6, 7, 9, 13, 14, 20])) for _ in range(60)]
    df = spark.createDataFrame(rows, "user_id long, h long")
    counts = (df.groupBy("user_id", F.timestamp_seconds(F.col("h") * 3600).alias("bucket_start"))
              .agg(F.count(F.lit(1)).alias("n")))
    out = idle_evicting_counts(counts, "user_id", "bucket_start", "n", 3600, 3).collect()
    got = {(int(r["bucket_start"].replace(tzinfo=UTC).timestamp()) // 3600, r["user_id"], r["n"])
           for r in out}
    assert got == simulate_idle_state(rows)


def test_user_idle_state_ignores_null_users_and_times(spark):
    rows = [(1, 2, ts(0), "RT"), (None, 2, ts(10), "RT"), (1, 2, None, "MT"), (1, 3, ts(3600 * 5), "RE")]
    df = spark.createDataFrame(rows, "user_a long, user_b long, ts timestamp, interaction string")
    got = sorted((seconds_of(r["bucket_start"]) // 3600, r["user_id"], r["n"])
                 for r in interactions.user_idle_state(df).collect())
    assert got == [(0, 1, 1), (1, 1, 1), (2, 1, 1), (5, 1, 1)]


def test_windowed_stream_join_counts_short_and_long_windows(spark):
    rows = [(7, 1, ts(0), "RT"), (2, 7, ts(60), "MT"), (7, 1, ts(3000), "RT"), (3, 7, ts(9000), "MT")]
    df = spark.createDataFrame(rows, "user_a long, user_b long, ts timestamp, interaction string")
    got = sorted((seconds_of(r["window_end"]), r["user_id"], r["short_n"], r["long_n"])
                 for r in interactions.windowed_stream_join(df).collect())
    # retweets at 0 and 3000 count for ticks within 40 minutes after them
    want = []
    for end in range(600, 12600 + 1, 600):
        short = sum(1 for s in (0, 3000) if end - 2400 <= s < end)
        long_ = sum(1 for s in (60, 9000) if end - 12000 <= s < end)
        if short and long_:
            want.append((end, 7, short, long_))
    assert got == want


def test_windowed_stream_join_equals_a_plain_count(spark):
    r = random.Random(8)
    users = [1, 2, 3, None]
    rows = [(r.choice(users), r.choice(users), r.choice([None, ts(r.randrange(-40_000, 40_000, 300))]) if r.random() < 0.1
             else ts(r.randrange(-40_000, 40_000, 300)), r.choice(["RT", "MT", "RE", "rt", None])) for _ in range(150)]
    rows += rows[:40]
    df = spark.createDataFrame(rows, "user_a long, user_b long, ts timestamp, interaction string")
    joined = interactions.windowed_stream_join(df)
    want = set()
    for end in range(-42_000, 54_000, 600):
        for user in (1, 2, 3):
            short = sum(1 for a, _, t, code in rows if t and code == "RT" and a == user and end - 2400 <= seconds_of(t) < end)
            long_ = sum(1 for _, b, t, code in rows if t and code == "MT" and b == user and end - 12000 <= seconds_of(t) < end)
            if short and long_:
                want.add((end, user, short, long_))
    got = [(seconds_of(x["window_end"]), x["user_id"], x["short_n"], x["long_n"]) for x in joined.collect()]
    assert len(got) == len(want) and set(got) == want


def test_blocked_words_and_dropped_total(spark):
    lines = spark.createDataFrame([("a a b x y",)], "value string")
    terms = spark.createDataFrame([("blocked", "a"), ("blocked", "b"), ("blocked", "c"),
                                   ("blocked", "a"), ("tracked", "x")], "list_name string, term string")
    counts = {r["word"]: r["n"] for r in words.blocked_word_count(lines, terms).collect()}
    assert counts == {"x": 1, "y": 1}
    assert words.blocked_word_total(lines, terms).first()["dropped"] == 3


def test_word_ranking_numbers_all_words_without_gaps(spark):
    lines = spark.createDataFrame([("b-b, A.a c",), ("é É a",)], "value string")
    got = sorted((r["rank"], r["word"], r["n"]) for r in words.word_ranking(lines).collect())
    assert got == [(1, "a", 3), (2, "b", 2), (3, "é", 2), (4, "c", 1)]
