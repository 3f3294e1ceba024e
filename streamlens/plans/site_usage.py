"""How visitors use a site: a traffic report with subtotals, and the ways from page to page.

Both jobs count a request once, however often its log line was delivered.  A page is
the endpoint up to its first ``?``, so calls with different parameters are one page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamlens.operators.windows import bucket_start
from streamlens.plans.access_logs import PARSED_REQUESTS_SQL, requests

DAY = 86400
REQUEST = ["ts", "log_file", "line_no"]  # the order of requests; the last two tell copies


def page_views(reqs: DataFrame) -> DataFrame:
    """Requests with their ``page``, one row for all copies of a log line."""
    return reqs.withColumn("page", F.substring_index("endpoint", "?", 1)).select(
        *REQUEST, "ip", "page", "response_code", "content_size").dropDuplicates(["log_file", "line_no"])


def site_traffic_report(reqs: DataFrame) -> DataFrame:
    """Requests, visitors, errors and bytes per day and page, per day, per page and overall.

    ``page`` is null in the rows over all pages, ``day_start`` in those over all days.
    Visitors are distinct addresses, so they don't add up to the subtotals.  The requests are
    first folded to one row per day, page and address; only those rows are
    repeated for the four levels.
    """
    failed = F.count_if(F.col("response_code") >= 500)
    visits = page_views(reqs).groupBy(bucket_start("ts", DAY).alias("day_start"), "page", "ip").agg(
        F.count(F.lit(1)).alias("n"), failed.alias("failed"), F.sum("content_size").alias("size"))
    return visits.cube("day_start", "page").agg(
        F.sum("n").alias("requests"), F.count_distinct("ip").alias("visitors"),
        F.sum("failed").alias("errors"), F.sum("size").alias("bytes"))


def page_transitions(reqs: DataFrame, gap_s: int = 1800) -> DataFrame:
    """How often each page leads to each next page; a null ``next_page`` is the end of a visit.

    A visit ends after more than ``gap_s`` seconds without a request.  ``share`` is the part of
    the page's requests that went on to the next page.  Requests are put in order within
    buckets as long as the gap, and then only the first and last request of each bucket
    are, so a busy address doesn't bring all its requests into one task.
    """
    views = page_views(reqs).select("ip", "page", *REQUEST, bucket_start("ts", gap_s).alias("bucket"))
    following = F.lead("page").over(Window.partitionBy("ip", "bucket").orderBy(*REQUEST))
    inside = views.select("page", following.alias("next_page")).where("next_page IS NOT NULL")
    request = F.struct(*REQUEST, "page")
    edges = views.groupBy("ip", "bucket").agg(F.min(request).alias("first"), F.max(request).alias("last"))
    later = F.lead("first").over(Window.partitionBy("ip").orderBy("bucket"))
    pause = F.unix_micros("later.ts") - F.unix_micros("last.ts")
    between = edges.withColumn("later", later).select(
        "last.page", F.when(pause <= gap_s * 1_000_000, F.col("later.page")).alias("next_page"))
    steps = inside.unionByName(between).groupBy("page", "next_page").agg(F.count(F.lit(1)).alias("n"))
    return steps.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("page")))


def run_site_traffic_report(spark: SparkSession, folder: str) -> DataFrame:
    return site_traffic_report(requests(spark, folder))


def run_page_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return page_transitions(requests(spark, folder))


# --- the same results stated in DuckDB SQL over the stored tables -------------

_VIEWS = PARSED_REQUESTS_SQL + """
, views AS (
  SELECT DISTINCT ON (log_file, line_no) log_file, line_no, ts, ip, response_code, content_size,
         string_split(endpoint, '?')[1] AS page
  FROM parsed
)
"""

SITE_TRAFFIC_REPORT_SQL = _VIEWS + """
SELECT to_timestamp(day_s) AS day_start, page, count(*) AS requests, count(DISTINCT ip) AS visitors,
       count(*) FILTER (response_code >= 500) AS errors, CAST(sum(content_size) AS BIGINT) AS bytes
FROM (SELECT *, epoch_us(ts) // 86400000000 * 86400 AS day_s FROM views)
GROUP BY CUBE (day_s, page) HAVING count(*) > 0
"""

PAGE_TRANSITIONS_SQL = _VIEWS + """
, steps AS (
  SELECT page, CASE WHEN lead(ts) OVER w - ts <= INTERVAL 30 MINUTE THEN lead(page) OVER w END AS next_page
  FROM views WINDOW w AS (PARTITION BY ip ORDER BY ts, log_file, line_no)
)
SELECT page, next_page, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY page) AS share
FROM steps GROUP BY page, next_page
"""
