"""Page ways, traffic subtotals and mention bursts on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

from streamlens.plans.bursts import mention_bursts
from streamlens.plans.site_usage import page_transitions, site_traffic_report

T0 = dt.datetime(2031, 3, 2, tzinfo=dt.timezone.utc)
REQUESTS = ("ts timestamp, log_file string, line_no int, ip string, endpoint string, response_code int, "
            "content_size bigint")


def requests(spark, rows):
    """Requests from (seconds, line, ip, endpoint, code, size)."""
    return spark.createDataFrame([(T0 + dt.timedelta(seconds=s), "log", *rest) for s, *rest in rows], REQUESTS)


def test_ways_end_after_the_gap_and_cross_its_buckets(spark):
    rows = [(10, 1, "a", "/x?q=1", 200, 1), (1790, 2, "a", "/y", 200, 1),
            (3590, 3, "a", "/x", 200, 1),  # exactly 30 minutes later, in another bucket: the same visit
            (5391, 4, "a", "/y", 200, 1),  # one second more: a new visit
            (5391, 5, "a", "/y?z", 200, 1), (5391, 5, "a", "/y?z", 200, 1),  # same time; a line sent twice
            (20, 6, "b", "/x", 200, 1)]
    got = {(r.page, r.next_page): (r.n, round(r.share, 4)) for r in page_transitions(requests(spark, rows)).collect()}
    assert got == {("/x", "/y"): (1, 0.3333), ("/x", None): (2, 0.6667), ("/y", "/x"): (1, 0.3333),
                   ("/y", "/y"): (1, 0.3333), ("/y", None): (1, 0.3333)}
    assert page_transitions(requests(spark, rows[:0])).count() == 0


def test_report_has_all_subtotals_and_counts_visitors_once(spark):
    rows = [(0, 1, "a", "/x", 500, None), (1, 2, "a", "/y", 200, 5), (2, 3, "b", "/x?1", 499, None),
            (86400, 4, "a", "/x", 503, None), (86400, 4, "a", "/x", 503, None)]
    got = {(r.day_start and r.day_start.day, r.page): tuple(r)[2:] for r in site_traffic_report(requests(spark, rows)).collect()}
    one, two = ((T0 + dt.timedelta(days=d)).astimezone().day for d in (0, 1))
    assert got == {(one, "/x"): (2, 2, 1, None), (one, "/y"): (1, 1, 0, 5), (two, "/x"): (1, 1, 1, None),
                   (one, None): (3, 2, 1, 5), (two, None): (1, 1, 1, None), (None, "/x"): (3, 2, 2, None),
                   (None, "/y"): (1, 1, 0, 5), (None, None): (4, 2, 2, 5)}
    assert site_traffic_report(requests(spark, rows[:0])).count() == 0


def test_bursts_are_decided_exactly_and_need_a_full_day_before(spark):
    def mentions(user, hour, n):
        return [(user, "MT", T0 + dt.timedelta(hours=hour))] * n

    # User 2 has 1 mention in each of 12 hours of the day before: mean 0.5, deviation 0.5, so the limit is 2.
    # User 3 has 6 in each of 12 hours: mean 3, deviation 3, limit exactly 12, which is no burst; 13 is one.
    rows = (mentions(1, 0, 9) + mentions(1, 23, 50) + mentions(1, 24, 4) + mentions(5, 24, 5)
            + [m for h in range(20, 32) for m in mentions(2, h, 1) + mentions(3, h, 6) + mentions(4, h, 6)]
            + mentions(2, 40, 5) + mentions(3, 40, 12) + mentions(4, 40, 13)
            + [(7, "RT", T0 + dt.timedelta(hours=50))] * 9 + [(None, "MT", T0), (7, "MT", None)])
    schema = "user_b bigint, interaction string, ts timestamp"
    found = mention_bursts(spark.createDataFrame(rows, schema)).collect()
    late = {(r.user_id, r.n, r.baseline) for r in found if r.bucket_start.timestamp() >= T0.timestamp() + 40 * 3600}
    assert late == {(2, 5, 0.5), (4, 13, 3.0)}
    assert {(r.user_id, r.n) for r in found} - {(u, n) for u, n, _ in late} == {(5, 5)}
    assert mention_bursts(spark.createDataFrame([], schema)).count() == 0
