"""Parsing and rendering of web server access-log lines.

A line parses when it has exactly the form

    IP IDENT USER [D/Mon/YYYY:H:MM:SS ZONE] "METHOD PATH PROTOCOL" STATUS SIZE

with single spaces, names a real calendar time, and has a SIZE that fits a
signed 64-bit integer (or is ``-``).  Parsing is one regular-expression test
followed by a split on spaces and casts; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# English month abbreviations, as written in access logs.
MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"

# The whole-line form: ip, identd, user, [date and time, zone],
# "method, path, protocol", status, size.
ACCESS_LOG_PATTERN = (
    "^([^ ]+) ([^ ]+) ([^ ]+) "
    "\\[(\\d{1,2}/(?:" + MONTHS + ")/\\d{4}:\\d{1,2}:\\d{2}:\\d{2}) ([+-]\\d{4})\\] "
    '"([^ ]+) ([^ ]+) ([^ ]+)" '
    "(\\d{3}) (\\d+|-)\\z"
)

# Datetime pattern of the bracketed time, zone included.
LOG_TIME_FORMAT = "d/MMM/yyyy:H:mm:ss Z"

# Unicode replacement character: marks bytes that could not be decoded.
UNDECODABLE = "�"

PARSED_COLUMNS = ["ip", "client_identd", "user_id", "date_time_string", "method",
                  "endpoint", "protocol", "response_code", "content_size", "ts"]


def parse_access_log(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Add the nine parsed fields, ``ts`` (UTC) and ``parsed`` to ``df``.

    ``parsed`` is true exactly for lines of the access-log form with a real
    calendar time and a SIZE within bigint; every other column is null when
    ``parsed`` is false.  Works on batch and streaming DataFrames alike.

    The work is staged in successive projections (test and split, then the
    time and size casts, then the checks), each referring to the previous
    stage's columns.  The optimizer does not inline an expensive expression
    that is used several times, so the regular expression, the split and the
    time parse each run once per line.
    """
    line = F.col(line_col)
    keep = [F.col(c) for c in df.columns]
    shaped = line.rlike(ACCESS_LOG_PATTERN) & ~F.contains(line, F.lit(UNDECODABLE))
    # A line of the right shape has exactly ten space-free pieces:
    # ip, identd, user, [time, zone], "method, path, protocol", status, size.
    split = df.select(*keep, F.when(shaped, F.split(line, " ", -1)).alias("_p"))
    p = F.col("_p")
    stamped = split.select(*keep, "_p", F.concat_ws(
        " ", F.substring(p[3], 2, 100), F.substring(p[4], 1, 5)).alias("_stamp"))
    typed = stamped.select(
        *keep, "_p", "_stamp",
        F.try_to_timestamp(F.col("_stamp"), F.lit(LOG_TIME_FORMAT)).alias("_ts"),
        F.when(p[9] != "-", p[9].try_cast("bigint")).alias("_size"))
    ok = F.coalesce(p.isNotNull() & F.col("_ts").isNotNull()
                    & ((p[9] == "-") | F.col("_size").isNotNull()), F.lit(False))
    checked = typed.select(*keep, "_p", "_stamp", "_ts", "_size", ok.alias("parsed"))
    fields = {
        "ip": p[0],
        "client_identd": p[1],
        "user_id": p[2],
        "date_time_string": F.col("_stamp"),
        "method": F.substring(p[5], 2, 1 << 20),
        "endpoint": p[6],
        "protocol": F.regexp_replace(p[7], '"$', ""),
        "response_code": p[8].cast("int"),
        "content_size": F.col("_size"),
        "ts": F.col("_ts"),
    }
    return checked.select(*keep,
                          *[F.when(F.col("parsed"), expr).alias(name)
                            for name, expr in fields.items()],
                          "parsed")


def _shaped(line_col: str):
    line = F.col(line_col)
    return line.rlike(ACCESS_LOG_PATTERN) & ~F.contains(line, F.lit(UNDECODABLE))


def _typed(shaped_rows: DataFrame, line_col: str) -> DataFrame:
    """Split lines known to have the right shape and cast time and size."""
    keep = [F.col(c) for c in shaped_rows.columns]
    split = shaped_rows.select(*keep, F.split(F.col(line_col), " ", -1).alias("_p"))
    p = F.col("_p")
    stamped = split.select(*keep, "_p", F.concat_ws(
        " ", F.substring(p[3], 2, 100), F.substring(p[4], 1, 5)).alias("_stamp"))
    return stamped.select(
        *keep, "_p", "_stamp",
        F.try_to_timestamp(F.col("_stamp"), F.lit(LOG_TIME_FORMAT)).alias("_ts"),
        F.when(p[9] != "-", p[9].try_cast("bigint")).alias("_size"))


def _valid() -> Column:
    return F.col("_ts").isNotNull() & ((F.col("_p")[9] == "-") | F.col("_size").isNotNull())


def parsed_requests(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Only the lines that parse, with their parsed fields.

    The shape test runs first, as a plain filter the optimizer can push to
    the scan, so splitting and time parsing only run on lines of the right
    shape.
    """
    typed = _typed(df.where(_shaped(line_col)), line_col).where(_valid())
    p = F.col("_p")
    return typed.select(
        *df.columns,
        p[0].alias("ip"),
        p[1].alias("client_identd"),
        p[2].alias("user_id"),
        F.col("_stamp").alias("date_time_string"),
        F.substring(p[5], 2, 1 << 20).alias("method"),
        p[6].alias("endpoint"),
        F.regexp_replace(p[7], '"$', "").alias("protocol"),
        p[8].cast("int").alias("response_code"),
        F.col("_size").alias("content_size"),
        F.col("_ts").alias("ts"),
    )


def rejected_lines(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Only the lines that do not parse, unchanged: lines of the wrong shape,
    and lines of the right shape with an impossible time or an oversized SIZE."""
    shaped = _shaped(line_col)
    misshapen = df.where(~F.coalesce(shaped, F.lit(False)))
    invalid = _typed(df.where(shaped), line_col).where(~_valid()).select(*df.columns)
    return misshapen.unionByName(invalid)


def render_access_log(ip: Column, client_identd: Column, user_id: Column,
                      date_time_string: Column, method: Column, endpoint: Column,
                      protocol: Column, response_code: Column,
                      content_size: Column) -> Column:
    """Render parsed fields back into the access-log line text."""
    return F.format_string(
        '%s %s %s [%s] "%s %s %s" %d %s',
        ip, client_identd, user_id, date_time_string, method, endpoint, protocol,
        response_code, F.coalesce(content_size.cast("string"), F.lit("-")))
