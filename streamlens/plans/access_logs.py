"""Web server access-log analytics.

All jobs start from raw lines (``log_file``, ``line_no``, ``arrived_at``,
``line``), parse them with ``streamlens.functions.logs`` and ignore lines
that do not parse.  Times are the request times converted to UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamlens.functions.logs import (
    ACCESS_LOG_PATTERN,
    parse_access_log,
    parsed_requests,
    rejected_lines,
    render_access_log,
)
from streamlens.operators.lookups import maybe_broadcast
from streamlens.operators.ranking import top_k_per_group
from streamlens.operators.sketches import distinct_per_window
from streamlens.operators.running import distinct_key_series, running_totals_per_key
from streamlens.operators.windows import (
    Agg,
    bucket_start,
    end_aligned_offset,
    sliding_aggregate,
    tumbling_aggregate,
)
from streamlens.session import new_work_dir
from streamlens.sources.tables import (
    DEFAULT_FILES_PER_TRIGGER,
    read_table,
    stream_table,
    stream_text_files,
    with_arrival_time,
)
from streamlens.streaming import sinks
from streamlens.streaming.runner import run_until_done, run_with_state

INGEST_COLUMNS = ["log_file", "line_no", "ip", "client_identd", "user_id", "date_time_string",
                  "method", "endpoint", "protocol", "response_code", "content_size", "ts"]
REJECT_COLUMNS = ["log_file", "line_no", "line"]

HOUR = 3600
# Sliding request windows: 6 minutes long, ending every 4 minutes.
SHORT_WINDOW, SHORT_SLIDE = 6 * 60, 4 * 60
SHORT_OFFSET = end_aligned_offset(SHORT_WINDOW, SHORT_SLIDE)


def requests(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed requests of the stored access log."""
    return parsed_requests(read_table(spark, folder, "access_log"))


# --- ingestion ---------------------------------------------------------------

def ingest_batch(batch: DataFrame, parsed_path: str, rejects_path: str, batch_id: int) -> None:
    """Split one micro-batch of raw lines into parsed rows and rejects.

    The flagged parse is cached once, so the shape test, split and time parse
    run once per line; both writes then filter the cached rows.
    """
    checked = parse_access_log(batch).persist()
    try:
        sinks.write_batch(checked.where("parsed").select(*INGEST_COLUMNS), parsed_path, batch_id)
        sinks.write_batch(checked.where(~F.col("parsed")).select(*REJECT_COLUMNS),
                          rejects_path, batch_id)
    finally:
        checked.unpersist()


def start_ingest(lines: DataFrame, parsed_path: str, rejects_path: str, checkpoint: str):
    """A streaming writer that parses raw lines into a parsed and a rejects table.

    Each micro-batch goes to its own batch folder in both tables, so a batch
    retried after a failure replaces its output, and the checkpoint makes a
    restarted query continue after the last committed file.
    """
    return (lines.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(lambda df, bid: ingest_batch(df, parsed_path, rejects_path, bid)))


def ingest_to_tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Stream the stored access log into parsed and rejects tables; read both back."""
    work = new_work_dir(spark, "access_log_ingest")
    parsed_path, rejects_path = f"{work}/parsed", f"{work}/rejects"
    run_until_done(start_ingest(stream_table(spark, folder, "access_log"),
                                parsed_path, rejects_path, f"{work}/checkpoint"))
    parsed = sinks.read_batches(spark, parsed_path).select(*INGEST_COLUMNS)
    rejects = sinks.read_batches(spark, rejects_path).select(*REJECT_COLUMNS)
    return parsed, rejects


def run_access_log_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed rows of the access log, written by the streaming ingest."""
    return ingest_to_tables(spark, folder)[0]


def run_access_log_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that did not parse, written next to the parsed table by the ingest."""
    return ingest_to_tables(spark, folder)[1]


def log_arrival_lag(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Per hour of ``arrived_at``: lines, parsed lines, and their largest and mean lag in seconds.

    The lag is the whole seconds from a request to the arrival of its line, rounded
    down, and negative if the request seems to be later.
    """
    lag = F.floor((F.unix_micros("arrived_at") - F.unix_micros("ts")) / 1_000_000).cast("bigint")
    timed = parse_access_log(lines, line_col).select("arrived_at", "parsed", lag.alias("lag"))
    return timed.groupBy(bucket_start("arrived_at", HOUR).alias("bucket_start")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if("parsed").alias("parsed"),
        F.max("lag").alias("max_lag_s"), F.avg("lag").alias("avg_lag_s"))


def follow_arrival_lag(spark: SparkSession, folder: str) -> DataFrame:
    """The arrival lag of log files dropped into a folder, read as a text stream.

    A line's arrival time is the time its file was last changed.
    """
    work = new_work_dir(spark, "log_arrival_lag")
    lines = with_arrival_time(stream_text_files(spark, folder, DEFAULT_FILES_PER_TRIGGER, line_sep="\n"))
    run_with_state(spark, sinks.to_batch_folders(log_arrival_lag(lines, "value"), f"{work}/hours", f"{work}/checkpoint",
                                                 output_mode="update"))
    return sinks.read_latest_per_key(spark, f"{work}/hours", ["bucket_start"])


def access_log_rejects(lines: DataFrame) -> DataFrame:
    """Lines that do not parse, exactly as given."""
    return rejected_lines(lines).select(*REJECT_COLUMNS)


# --- per-request jobs --------------------------------------------------------

def access_log_render(reqs: DataFrame) -> DataFrame:
    """Render parsed requests back into log-line text."""
    return reqs.select("log_file", "line_no", render_access_log(
        F.col("ip"), F.col("client_identd"), F.col("user_id"), F.col("date_time_string"),
        F.col("method"), F.col("endpoint"), F.col("protocol"), F.col("response_code"),
        F.col("content_size")).alias("rendered"))


def failed_requests(reqs: DataFrame) -> DataFrame:
    """Requests that ended in a server error (status 500 or more)."""
    return (reqs.where(F.col("response_code") >= 500)
            .select("log_file", "line_no", "ts", "ip", "endpoint", "response_code"))


def visitor_sessions(reqs: DataFrame, gap_s: int = 1800) -> DataFrame:
    """Visits of each address, ended by more than ``gap_s`` seconds without a request.

    Requests of one address within a bucket as long as the gap belong to one visit, so
    they are first folded to one row per address and bucket.  Only those rows are put
    in order, and a busy address doesn't bring all its requests into one task.
    """
    buckets = reqs.groupBy("ip", bucket_start("ts", gap_s).alias("_bucket")).agg(
        F.min("ts").alias("_first"), F.max("ts").alias("_last"), F.count(F.lit(1)).alias("_n"),
        F.sum("content_size").alias("_bytes"))
    in_order = Window.partitionBy("ip").orderBy("_bucket")
    pause = F.unix_micros("_first") - F.unix_micros(F.lag("_last").over(in_order))
    visits = (buckets.withColumn("_new", F.when(pause <= gap_s * 1_000_000, 0).otherwise(1))
              .withColumn("_visit", F.sum("_new").over(in_order)))
    return visits.groupBy("ip", "_visit").agg(
        F.min("_first").alias("session_start"), F.max("_last").alias("session_end"),
        F.sum("_n").alias("requests"), F.sum("_bytes").alias("bytes")).drop("_visit")


def visitor_session_stream(reqs: DataFrame, gap: str = "30 minutes", delay: str = "1 hour") -> DataFrame:
    """The streaming form: a visit is given out once the watermark has passed its end.

    A late request that lies between two visits joins them.  A session window ends
    when its gap is over, so the gap is a microsecond longer than the longest pause.
    """
    visit = F.session_window("ts", f"{gap} 1 microsecond")
    return (reqs.withWatermark("ts", delay).groupBy("ip", visit.alias("_visit")).agg(
        F.min("ts").alias("session_start"), F.max("ts").alias("session_end"),
        F.count(F.lit(1)).alias("requests"), F.sum("content_size").alias("bytes")).drop("_visit"))


def run_visitor_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return visitor_sessions(requests(spark, folder))


def refreshing_ip_watch(reqs: DataFrame, ip_lists: DataFrame) -> DataFrame:
    """Requests from watched addresses, using the list version valid at each request.

    A list entry holds for ``valid_from <= ts < valid_to`` (open-ended when
    ``valid_to`` is null); list addresses are compared after trimming spaces.
    """
    entries = ip_lists.select(F.trim("ip").alias("watched_ip"), "version", "valid_from",
                              "valid_to")
    cond = ((reqs["ip"] == entries["watched_ip"])
            & (reqs["ts"] >= entries["valid_from"])
            & (entries["valid_to"].isNull() | (reqs["ts"] < entries["valid_to"])))
    return (reqs.join(maybe_broadcast(entries), cond, "inner")
            .select("log_file", "line_no", "ts", "ip", "version"))


def refreshing_watch_batch(batch: DataFrame, spark: SparkSession, folder: str,
                           out_path: str, batch_id: int) -> None:
    """Join one micro-batch with the list as stored *now*, so new versions are
    picked up by a running query without a restart."""
    lists = read_table(spark, folder, "ip_lists")
    sinks.write_batch(refreshing_ip_watch(parsed_requests(batch), lists), out_path, batch_id)


def run_refreshing_ip_watch(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the access log, re-reading the watch list for every micro-batch."""
    work = new_work_dir(spark, "refreshing_ip_watch")
    out = f"{work}/matches"
    writer = (stream_table(spark, folder, "access_log").writeStream
              .option("checkpointLocation", f"{work}/checkpoint")
              .foreachBatch(lambda df, bid: refreshing_watch_batch(df, spark, folder, out, bid)))
    run_until_done(writer)
    return sinks.read_batches(
        spark, out, "log_file string, line_no int, ts timestamp, ip string, version int")


# --- hourly jobs -------------------------------------------------------------

def ip_traffic(reqs: DataFrame) -> DataFrame:
    """Requests and bytes per client address per UTC hour."""
    return tumbling_aggregate(reqs, "ts", HOUR, ["ip"],
                              [Agg("requests", "count"),
                               Agg("bytes", "sum", F.col("content_size"))])


def top_ips_per_window(reqs: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` busiest addresses of each hour, ties by address."""
    counts = tumbling_aggregate(reqs, "ts", HOUR, ["ip"], [Agg("requests", "count")],
                                start_col="window_start")
    ranked = top_k_per_group(counts, ["window_start"],
                             [F.col("requests").desc(), F.col("ip").asc()], k)
    return ranked.select("window_start", F.col("rank").cast("int"), "ip", "requests")


def error_rate_per_window(reqs: DataFrame) -> DataFrame:
    """Requests, server errors and their share per UTC hour."""
    counts = tumbling_aggregate(reqs, "ts", HOUR, [],
                                [Agg("requests", "count"),
                                 Agg("errors", "count_if", F.col("response_code") >= 500)],
                                start_col="window_start")
    return counts.select("window_start", "requests", F.col("errors").cast("bigint"),
                         (F.col("errors") / F.col("requests")).alias("error_share"))


def status_running_totals(reqs: DataFrame) -> DataFrame:
    """Per hour, the running count of every status code seen so far."""
    counts = tumbling_aggregate(reqs, "ts", HOUR, ["response_code"], [Agg("n", "count")])
    return running_totals_per_key(counts, "bucket_start", ["response_code"], "n", HOUR)


def ip_key_count(reqs: DataFrame) -> DataFrame:
    """Per hour, the number of distinct addresses seen up to the end of that hour."""
    return distinct_key_series(reqs.select(bucket_start("ts", HOUR).alias("bucket_start"), "ip"),
                               "bucket_start", "ip", "keys", HOUR)


def response_code_totals(reqs: DataFrame) -> DataFrame:
    """Requests per status code (a running count when ``reqs`` is a stream)."""
    return reqs.groupBy("response_code").agg(F.count(F.lit(1)).alias("n"))


def run_response_code_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Keep per-status counts as checkpointed streaming state; return the final counts."""
    work = new_work_dir(spark, "response_code_totals")
    counts = response_code_totals(parsed_requests(stream_table(spark, folder, "access_log")))
    run_with_state(spark, sinks.to_batch_folders(counts, f"{work}/history", f"{work}/checkpoint",
                                                 output_mode="update"))
    return sinks.read_latest_per_key(spark, f"{work}/history", ["response_code"])


def request_counts_per_hour(reqs: DataFrame) -> DataFrame:
    """Requests per UTC hour."""
    return tumbling_aggregate(reqs, "ts", HOUR, [], [Agg("requests", "count")])


def run_request_count_history(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain a history table of per-hour request counts from a stream.

    Each micro-batch writes the hours it changed, with their complete counts
    so far and a write time, into its own batch folder (a retry replaces
    it).  The history's newest row per hour is the current count.
    """
    work = new_work_dir(spark, "request_count_history")
    counts = request_counts_per_hour(parsed_requests(stream_table(spark, folder, "access_log")))
    run_with_state(spark, sinks.to_batch_folders(counts, f"{work}/history", f"{work}/checkpoint",
                                                 output_mode="update", stamp=True))
    return (sinks.read_latest_per_key(spark, f"{work}/history", ["bucket_start"])
            .select("bucket_start", "requests"))


# --- sliding windows ---------------------------------------------------------

def window_request_total(reqs: DataFrame) -> DataFrame:
    """Requests in 6-minute windows ending every 4 minutes."""
    return sliding_aggregate(reqs, "ts", SHORT_WINDOW, SHORT_SLIDE, [],
                             [Agg("requests", "count")], offset=SHORT_OFFSET)


def ip_window_requests(reqs: DataFrame) -> DataFrame:
    """Requests per address in 6-minute windows ending every 4 minutes."""
    return sliding_aggregate(reqs, "ts", SHORT_WINDOW, SHORT_SLIDE, ["ip"],
                             [Agg("requests", "count")], offset=SHORT_OFFSET
                             ).select("window_start", "window_end", "ip", "requests")


def run_ip_window_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Per-address window counts, saved as a table and as one text folder per window end."""
    work = new_work_dir(spark, "ip_window_requests")
    ip_window_requests(requests(spark, folder)).write.parquet(f"{work}/table")
    result = spark.read.parquet(f"{work}/table")
    sinks.write_text_per_group(
        result.withColumn("window_end_ms", F.unix_millis("window_end")),
        f"{work}/text", "window_end_ms",
        F.format_string("%s %d", F.col("ip"), F.col("requests")))
    return result


def window_status_counts(reqs: DataFrame) -> DataFrame:
    """Frequency of each status code in 6-minute windows ending every 4 minutes."""
    return sliding_aggregate(reqs, "ts", SHORT_WINDOW, SHORT_SLIDE, ["response_code"],
                             [Agg("n", "count")], offset=SHORT_OFFSET)


def window_max_response_size(reqs: DataFrame) -> DataFrame:
    """Largest response size in 6-minute windows ending every 4 minutes.

    Windows with requests but no known size hold null.
    """
    return sliding_aggregate(reqs, "ts", SHORT_WINDOW, SHORT_SLIDE, [],
                             [Agg("max_size", "max", F.col("content_size"))],
                             offset=SHORT_OFFSET)


def window_bytes_total(reqs: DataFrame) -> DataFrame:
    """Bytes served in 30-minute windows starting every 10 minutes."""
    return sliding_aggregate(reqs, "ts", 30 * 60, 10 * 60, [],
                             [Agg("bytes", "sum", F.col("content_size"))])


# --- approximate summaries ---------------------------------------------------

def approx_size_quantiles(reqs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of response size per status.

    ``percentile_approx`` is a mergeable sketch, so each task summarises its
    rows before the shuffle; rank error is at most ``N / accuracy``.
    """
    sized = reqs.where(F.col("content_size").isNotNull())
    q = F.percentile_approx("content_size", [0.5, 0.9, 0.99], accuracy)
    return (sized.groupBy("response_code")
            .agg(F.count(F.lit(1)).alias("n_sizes"), q.alias("_q"))
            .select("response_code", "n_sizes", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


def approx_distinct_ips_per_day(reqs: DataFrame, rsd: float | None = None) -> DataFrame:
    """Distinct addresses per UTC day.

    By default the count is exact (see ``distinct_per_window``); with ``rsd``
    a HyperLogLog++ sketch of that relative error is used instead.
    """
    return distinct_per_window(reqs, "ts", 86400, "ip", "day_start", "distinct_ips", rsd)


# --- export ------------------------------------------------------------------

def export_records(reqs: DataFrame) -> DataFrame:
    """Parsed requests as JSON records keyed by address, ready for an outside store."""
    return reqs.select(F.col("ip").alias("partition_key"),
                       F.to_json(F.struct(*[c for c in INGEST_COLUMNS])).alias("record"))


# --- runners over stored tables ----------------------------------------------

def run_access_log_render(spark: SparkSession, folder: str) -> DataFrame:
    return access_log_render(requests(spark, folder))


def run_failed_requests(spark: SparkSession, folder: str) -> DataFrame:
    return failed_requests(requests(spark, folder))


def run_ip_traffic(spark: SparkSession, folder: str) -> DataFrame:
    return ip_traffic(requests(spark, folder))


def run_status_running_totals(spark: SparkSession, folder: str) -> DataFrame:
    return status_running_totals(requests(spark, folder))


def run_window_request_total(spark: SparkSession, folder: str) -> DataFrame:
    return window_request_total(requests(spark, folder))


def run_window_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    return window_status_counts(requests(spark, folder))


def run_top_ips_per_window(spark: SparkSession, folder: str) -> DataFrame:
    return top_ips_per_window(requests(spark, folder))


def run_window_max_response_size(spark: SparkSession, folder: str) -> DataFrame:
    return window_max_response_size(requests(spark, folder))


def run_window_bytes_total(spark: SparkSession, folder: str) -> DataFrame:
    return window_bytes_total(requests(spark, folder))


def run_error_rate_per_window(spark: SparkSession, folder: str) -> DataFrame:
    return error_rate_per_window(requests(spark, folder))


def run_approx_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx_size_quantiles(requests(spark, folder))


def run_approx_distinct_ips_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_ips_per_day(requests(spark, folder))


def run_ip_key_count(spark: SparkSession, folder: str) -> DataFrame:
    return ip_key_count(requests(spark, folder))


# --- the same results stated in DuckDB SQL over the stored tables -------------

# Parsed requests: lines of the full access-log form with a real time and a
# SIZE within bigint, split on their nine single spaces.
PARSED_REQUESTS_SQL = f"""
WITH shaped AS (
  SELECT log_file, line_no, line, string_split(line, ' ') AS p
  FROM access_log
  WHERE regexp_full_match(line, '{ACCESS_LOG_PATTERN.replace("'", "''")}')
    AND NOT contains(line, chr(65533))
), typed AS (
  SELECT log_file, line_no, line, p[1] AS ip, p[2] AS client_identd, p[3] AS user_id,
         substr(p[4], 2) || ' ' || substr(p[5], 1, 5) AS date_time_string,
         substr(p[6], 2) AS method, p[7] AS endpoint, rtrim(p[8], '"') AS protocol,
         CAST(p[9] AS INTEGER) AS response_code, p[10] AS size_text,
         TRY_CAST(p[10] AS BIGINT) AS content_size,
         try_strptime(substr(p[4], 2) || ' ' || substr(p[5], 1, 5), '%d/%b/%Y:%H:%M:%S %z') AS ts
  FROM shaped
), parsed AS (
  SELECT log_file, line_no, ip, client_identd, user_id, date_time_string, method, endpoint,
         protocol, response_code, content_size, ts
  FROM typed
  WHERE ts IS NOT NULL AND (size_text = '-' OR content_size IS NOT NULL)
)
"""

ACCESS_LOG_INGEST_SQL = PARSED_REQUESTS_SQL + "SELECT * FROM parsed"

ACCESS_LOG_REJECTS_SQL = PARSED_REQUESTS_SQL + """
SELECT a.log_file, a.line_no, a.line FROM access_log a
WHERE NOT EXISTS (SELECT 1 FROM parsed p WHERE p.log_file = a.log_file AND p.line_no = a.line_no)
"""

ACCESS_LOG_RENDER_SQL = PARSED_REQUESTS_SQL + """
SELECT log_file, line_no,
       ip || ' ' || client_identd || ' ' || user_id || ' [' || date_time_string || '] "' ||
       method || ' ' || endpoint || ' ' || protocol || '" ' || response_code || ' ' ||
       coalesce(CAST(content_size AS VARCHAR), '-') AS rendered
FROM parsed
"""

FAILED_REQUESTS_SQL = PARSED_REQUESTS_SQL + """
SELECT log_file, line_no, ts, ip, endpoint, response_code FROM parsed WHERE response_code >= 500
"""

IP_TRAFFIC_SQL = PARSED_REQUESTS_SQL + """
SELECT to_timestamp(epoch_us(ts) // 3600000000 * 3600) AS bucket_start, ip,
       count(*) AS requests, CAST(sum(content_size) AS BIGINT) AS bytes
FROM parsed GROUP BY 1, 2
"""

RESPONSE_CODE_TOTALS_SQL = PARSED_REQUESTS_SQL + """
SELECT response_code, count(*) AS n FROM parsed GROUP BY 1
"""

STATUS_RUNNING_TOTALS_SQL = PARSED_REQUESTS_SQL + """
, hourly AS (
  SELECT epoch_us(ts) // 3600000000 AS h, response_code, count(*) AS c FROM parsed GROUP BY 1, 2
), hours AS (
  SELECT range AS h FROM range((SELECT min(h) FROM hourly), (SELECT max(h) FROM hourly) + 1)
), codes AS (
  SELECT response_code, min(h) AS first_h FROM hourly GROUP BY 1
)
SELECT to_timestamp(hours.h * 3600) AS bucket_start, codes.response_code,
       CAST(sum(coalesce(hourly.c, 0)) OVER (PARTITION BY codes.response_code ORDER BY hours.h)
            AS BIGINT) AS n
FROM codes JOIN hours ON hours.h >= codes.first_h
LEFT JOIN hourly ON hourly.h = hours.h AND hourly.response_code = codes.response_code
"""

# Windows of 6 minutes ending on multiples of 4 minutes: each time lies in the
# windows ending at the next two multiples of 4 minutes after it.
_SHORT_WINDOWS = """
, w AS (
  SELECT parsed.*, (epoch_us(ts) // 240000000 + 1 + i) * 240 AS end_s
  FROM parsed, range(2) r(i)
), win AS (
  SELECT * FROM w WHERE epoch_us(ts) >= (end_s - 360) * 1000000
)
"""

WINDOW_REQUEST_TOTAL_SQL = PARSED_REQUESTS_SQL + _SHORT_WINDOWS + """
SELECT to_timestamp(end_s - 360) AS window_start, to_timestamp(end_s) AS window_end,
       count(*) AS requests
FROM win GROUP BY end_s
"""

IP_WINDOW_REQUESTS_SQL = PARSED_REQUESTS_SQL + _SHORT_WINDOWS + """
SELECT to_timestamp(end_s - 360) AS window_start, to_timestamp(end_s) AS window_end, ip,
       count(*) AS requests
FROM win GROUP BY end_s, ip
"""

WINDOW_MAX_RESPONSE_SIZE_SQL = PARSED_REQUESTS_SQL + _SHORT_WINDOWS + """
SELECT to_timestamp(end_s - 360) AS window_start, to_timestamp(end_s) AS window_end,
       max(content_size) AS max_size
FROM win GROUP BY end_s
"""

WINDOW_STATUS_COUNTS_SQL = PARSED_REQUESTS_SQL + _SHORT_WINDOWS + """
SELECT to_timestamp(end_s - 360) AS window_start, to_timestamp(end_s) AS window_end,
       response_code, count(*) AS n
FROM win GROUP BY end_s, response_code
"""

TOP_IPS_PER_WINDOW_SQL = PARSED_REQUESTS_SQL + """
, c AS (
  SELECT epoch_us(ts) // 3600000000 AS h, ip, count(*) AS requests FROM parsed GROUP BY 1, 2
), r AS (
  SELECT h, ip, requests, row_number() OVER (PARTITION BY h ORDER BY requests DESC, ip) AS rank
  FROM c
)
SELECT to_timestamp(h * 3600) AS window_start, CAST(rank AS INTEGER) AS rank, ip, requests
FROM r WHERE rank <= 5
"""

WINDOW_BYTES_TOTAL_SQL = PARSED_REQUESTS_SQL + """
, w AS (
  SELECT content_size, (epoch_us(ts) // 600000000 - i) * 600 AS start_s
  FROM parsed, range(3) r(i)
)
SELECT to_timestamp(start_s) AS window_start, to_timestamp(start_s + 1800) AS window_end,
       CAST(sum(content_size) AS BIGINT) AS bytes
FROM w GROUP BY start_s
"""

ERROR_RATE_PER_WINDOW_SQL = PARSED_REQUESTS_SQL + """
SELECT to_timestamp(epoch_us(ts) // 3600000000 * 3600) AS window_start, count(*) AS requests,
       CAST(count(*) FILTER (WHERE response_code >= 500) AS BIGINT) AS errors,
       count(*) FILTER (WHERE response_code >= 500) / count(*) AS error_share
FROM parsed GROUP BY 1
"""

IP_KEY_COUNT_SQL = PARSED_REQUESTS_SQL + """
, firsts AS (SELECT ip, min(epoch_us(ts)) // 3600000000 AS h FROM parsed GROUP BY 1),
hours AS (
  SELECT range AS h FROM range((SELECT min(epoch_us(ts)) // 3600000000 FROM parsed),
                               (SELECT max(epoch_us(ts)) // 3600000000 FROM parsed) + 1)
)
SELECT to_timestamp(hours.h * 3600) AS bucket_start,
       CAST((SELECT count(*) FROM firsts WHERE firsts.h <= hours.h) AS BIGINT) AS keys
FROM hours
"""

REFRESHING_IP_WATCH_SQL = PARSED_REQUESTS_SQL + """
SELECT p.log_file, p.line_no, p.ts, p.ip, l.version
FROM parsed p JOIN ip_lists l
  ON p.ip = trim(l.ip) AND p.ts >= l.valid_from AND (l.valid_to IS NULL OR p.ts < l.valid_to)
"""

REQUEST_COUNT_HISTORY_SQL = PARSED_REQUESTS_SQL + """
SELECT to_timestamp(epoch_us(ts) // 3600000000 * 3600) AS bucket_start, count(*) AS requests
FROM parsed GROUP BY 1
"""

VISITOR_SESSIONS_SQL = PARSED_REQUESTS_SQL + """
, o AS (
  SELECT ip, ts, content_size,
         CASE WHEN ts - lag(ts) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS is_new
  FROM parsed WINDOW w AS (PARTITION BY ip ORDER BY ts)
), s AS (
  SELECT *, sum(is_new) OVER (PARTITION BY ip ORDER BY ts) AS visit FROM o
)
SELECT ip, min(ts) AS session_start, max(ts) AS session_end, count(*) AS requests,
       CAST(sum(content_size) AS BIGINT) AS bytes
FROM s GROUP BY ip, visit
"""

LOG_ARRIVAL_LAG_SQL = PARSED_REQUESTS_SQL + """
, lags AS (
  SELECT a.arrived_at, CAST(floor((epoch_us(a.arrived_at) - epoch_us(p.ts)) / 1000000) AS BIGINT) AS lag
  FROM (SELECT log_file, line_no, any_value(ts) AS ts FROM parsed GROUP BY 1, 2) p
  RIGHT JOIN access_log a USING (log_file, line_no)
)
SELECT to_timestamp(epoch_us(arrived_at) // 3600000000 * 3600) AS bucket_start, count(*) AS lines,
       count(lag) AS parsed, max(lag) AS max_lag_s, avg(lag) AS avg_lag_s
FROM lags GROUP BY 1
"""
