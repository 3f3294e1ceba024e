"""Column functions on small hand-made rows, including the odd cases."""

from __future__ import annotations

from pyspark.sql import functions as F

from streamlens.functions.logs import parse_access_log, render_access_log
from streamlens.functions.numbers import exact_square, integer_tokens, residue, to_integer
from streamlens.functions.orders import parse_order_time, value_cents
from streamlens.functions.records import decode_utf8
from streamlens.functions.text import (
    clean_keyword,
    hashtags,
    lower_words,
    split_ascii_whitespace,
    split_single_space,
    split_unicode_whitespace,
)


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("out")).first()["out"]


def test_single_space_split_keeps_empty_tokens(spark):
    assert one(spark, split_single_space("v"), "a  b ") == ["a", "", "b", ""]
    assert one(spark, split_single_space("v"), "") == [""]
    assert one(spark, split_single_space("v"), "a\tb\r") == ["a\tb\r"]


def test_whitespace_splits(spark):
    assert one(spark, split_ascii_whitespace("v"), "  1\t2\x0b3\x0c 4\r\n") == ["1", "2", "3", "4"]
    assert one(spark, split_ascii_whitespace("v"), "   ") == []
    assert one(spark, split_unicode_whitespace("v"), "a b　c  d") == ["a", "b", "c", "d"]


def test_keyword_class_removes_digits_and_capitals_keeps_apostrophes(spark):
    # ")-_" in the class is the range U+0029..U+005F
    assert one(spark, clean_keyword("v"), "don't!") == "don't"
    assert one(spark, clean_keyword("v"), "a1b2(c)~") == "abc"
    assert one(spark, clean_keyword("v"), "ABC_[]") == ""
    assert one(spark, clean_keyword("v"), "é`{") == "é`{"


def test_hashtags_lowercase_and_keep_trailing_punctuation(spark):
    assert one(spark, hashtags("v"), "#Goal! and #WIN, #") == ["#goal!", "#win,", "#"]
    assert one(spark, hashtags("v"), "no tags") == []


def test_lower_words(spark):
    assert one(spark, lower_words("v"), "#Football! vs Footballs, 2-1") == [
        "football", "vs", "footballs", "2", "1"]


def test_integer_tokens(spark):
    df = spark.createDataFrame([("+5 -3 007 1e3 0x1F 1.5 ٣ 9223372036854775808 -9223372036854775808",)],
                               "v string")
    out = df.select(F.transform(integer_tokens("v"), to_integer).alias("x")).first()["x"]
    assert out == [5, -3, 7, None, None, None, None, None, -9223372036854775808]


def test_residue_is_non_negative(spark):
    df = spark.createDataFrame([(-3,), (13,), (-10,)], "x long")
    assert [r[0] for r in df.select(residue("x")).collect()] == [7, 3, 0]


def test_exact_square_of_extreme_values(spark):
    df = spark.createDataFrame([(-9223372036854775808,)], "x long")
    assert int(df.select(exact_square("x")).first()[0]) == 9223372036854775808 ** 2


def test_parse_access_log_sizes_hours_and_rejects(spark):
    # made-up log lines for the test, some deliberately malformed
    lines = [
        '10.0.0.1 - - [03/Mar/2031:16:42:02 +0000] "GET /a HTTP/1.1" 200 512',
        '10.0.0.1 - u1 [3/Mar/2031:1:02:03 -0800] "POST /b?x=1 HTTP/2.0" 304 -',
        "junk line",
        '10.0.0.1 - - [31/Feb/2031:16:42:02 +0000] "GET /a HTTP/1.1" 200 512',
        '10.0.0.1 - - [03/mar/2031:16:42:02 +0000] "GET /a HTTP/1.1" 200 512',
        '10.0.0.1 - - [03/Mar/2031:16:42:02 +0000] "GET /a HTTP/1.1" 200 99999999999999999999',
        '10.0.0.1 - - [03/Mar/2031:16:42:02 +0000] "GET /a HTTP/1.1" 200 3000000000',
        "",
    ]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "line_no int, line string")
    rows = {r["line_no"]: r for r in parse_access_log(df).collect()}
    assert rows[0]["parsed"] and rows[0]["content_size"] == 512 and rows[0]["response_code"] == 200
    assert rows[1]["parsed"] and rows[1]["content_size"] is None
    assert rows[1]["ts"].isoformat().startswith("2031-03-03")
    assert rows[1]["date_time_string"] == "3/Mar/2031:1:02:03 -0800"
    assert rows[1]["method"] == "POST" and rows[1]["protocol"] == "HTTP/2.0"
    assert rows[6]["parsed"] and rows[6]["content_size"] == 3000000000
    assert [i for i, r in rows.items() if not r["parsed"]] == [2, 3, 4, 5, 7]
    assert all(r["ip"] is None for r in rows.values() if not r["parsed"])


def test_render_round_trips_the_line(spark):
    lines = ['10.0.0.1 - - [03/Mar/2031:16:42:02 +0000] "GET /a HTTP/1.1" 200 0512',
             '2001:db8::1 x y [3/Mar/2031:1:02:03 +0530] "GET / HTTP/1.0" 404 -']
    parsed = parse_access_log(spark.createDataFrame([(s,) for s in lines], "line string"))
    out = parsed.select(render_access_log(*[F.col(c) for c in [
        "ip", "client_identd", "user_id", "date_time_string", "method", "endpoint", "protocol",
        "response_code", "content_size"]]).alias("r")).collect()
    assert [r["r"] for r in out] == [lines[0].replace(" 0512", " 512"), lines[1]]


def test_order_time_parse(spark):
    df = spark.createDataFrame([("3/5/2031 9:05:01",), ("13/5/2031 9:05:01",), ("2/30/2031 9:05:01",),
                                ("3/5/2031 9:5:01",), (None,)], "v string")
    out = [r[0] for r in df.select(parse_order_time("v")).collect()]
    assert out[0] is not None and out[0].hour == 9 and out[1:] == [None, None, None, None]


def test_value_cents_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(3, 0.125), (2, 13.09)], "qty int, price float")
    assert [r[0] for r in df.select(value_cents("qty", "price")).collect()] == [39, 2618]


def test_decode_utf8_skips_invalid_and_null(spark):
    # made-up bytes for the test; the second is deliberately not UTF-8
    df = spark.createDataFrame([(bytearray(b"ok \xc3\xa9"),), (bytearray(b"\xff\xfe{"),), (None,)],
                               "v binary")
    assert [r[0] for r in df.select(decode_utf8("v")).collect()] == ["ok é", None, None]
