"""Social interaction log analytics (retweets ``RT``, mentions ``MT``, replies ``RE``).

Input rows carry ``user_a`` (acting user), ``user_b`` (user acted on), the
event time ``ts``, the ``interaction`` code, the ``src_file`` the row came
in and the file's landing time ``arrived_at``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from streamlens.operators.influence import influence_scores
from streamlens.operators.lookups import keep_listed, maybe_broadcast
from streamlens.operators.running import ordered_running_total
from streamlens.operators.sketches import distinct_per_window
from streamlens.operators.state import idle_evicting_counts
from streamlens.operators.windows import (
    MICROS,
    Agg,
    assign_windows,
    bucket_start,
    sliding_aggregate,
    tumbling_aggregate,
)
from streamlens.session import materialize, new_work_dir
from streamlens.sources.tables import SCHEMAS, read_table, stream_table
from streamlens.streaming import sinks
from streamlens.streaming.runner import run_every, run_until_done, run_with_state
from streamlens.streaming.state import idle_state_stream

CODES = ["RT", "MT", "RE"]
RAW_COLUMNS = ["user_a", "user_b", "ts", "interaction", "src_file", "arrived_at"]
VALID_COLUMNS = ["user_a", "user_b", "ts", "interaction", "src_file"]
HOUR = 3600
TEN_MINUTES = 600


def interactions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "interactions")


# --- ingestion ---------------------------------------------------------------

def is_valid(df: DataFrame) -> F.Column:
    """Users and time present and a known code, compared exactly."""
    return F.coalesce(F.col("user_a").isNotNull() & F.col("user_b").isNotNull()
                      & F.col("ts").isNotNull() & F.col("interaction").isin(*CODES), F.lit(False))


def ingest_batch(batch: DataFrame, path: str, batch_id: int) -> None:
    """Write the valid rows of a micro-batch to one Parquet folder and the rest to quarantine."""
    outcome = F.when(is_valid(batch), "valid").otherwise("quarantine")
    sinks.write_batch_split(batch.withColumn("outcome", outcome), path, batch_id, "outcome")


def read_ingested(spark: SparkSession, path: str, outcome: str = "valid") -> DataFrame:
    """The rows that ``ingest_batch`` wrote as ``valid`` or as ``quarantine``, with all columns."""
    rows = sinks.read_batches(spark, path, f"{SCHEMAS['interactions']}, outcome string")
    return rows.where(F.col("outcome") == outcome).select(*RAW_COLUMNS)


def ingest_stream(stream: DataFrame) -> DataFrame:
    """Run the ingest over an interaction stream (Parquet or CSV files) until
    the stored files are processed; return the valid rows written.

    Each micro-batch has a folder ``outcome=valid`` and one ``outcome=quarantine`` below
    ``<work>/rows``; the checkpoint makes a restart read each file once.
    """
    spark = stream.sparkSession
    work = new_work_dir(spark, "interaction_ingest")
    run_until_done(stream.writeStream.option("checkpointLocation", f"{work}/checkpoint")
                   .foreachBatch(lambda df, bid: ingest_batch(df, f"{work}/rows", bid)))
    return read_ingested(spark, f"{work}/rows").select(*VALID_COLUMNS)


def run_interaction_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream stored interaction files, splitting valid rows from quarantined ones."""
    return ingest_stream(stream_table(spark, folder, "interactions"))


def mentioned_users(df: DataFrame) -> DataFrame:
    """The mentioned user of every mention (code exactly ``MT``)."""
    return df.where(F.col("interaction") == "MT").select("user_b")


def start_mentioned_users(stream: DataFrame, path: str, checkpoint: str):
    """Append mentioned users to a Parquet folder (trigger chosen by the caller)."""
    return sinks.to_parquet(mentioned_users(stream), path, checkpoint)


def run_mentioned_users(spark: SparkSession, folder: str,
                        trigger: str = "10 seconds") -> DataFrame:
    """Stream mentioned users into a Parquet sink on a processing-time trigger.

    The query is started, given the time to process everything stored, then
    stopped; a restart with the same checkpoint would continue from there.
    """
    work = new_work_dir(spark, "mentioned_users")
    writer = start_mentioned_users(stream_table(spark, folder, "interactions"),
                                   f"{work}/out", f"{work}/checkpoint")
    query = run_every(writer, trigger)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return spark.read.schema("user_b bigint").parquet(f"{work}/out")


# --- windows -----------------------------------------------------------------

def watchlist_activity(df: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Rows of watch-listed users per 60-minute window sliding every 10 minutes."""
    # A semi join keeps each row once however often an id is listed.
    listed = watchlist.select(F.col("user_id").alias("user_a"))
    rows = keep_listed(df.select("user_a", "ts"), listed, ["user_a"])
    return sliding_aggregate(rows, "ts", 3600, 600, ["user_a"], [Agg("n", "count")])


def run_watchlist_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Watch-list activity as a complete-mode stream with a static watch list."""
    work = new_work_dir(spark, "watchlist_activity")
    watchlist = read_table(spark, folder, "watchlist")
    counts = watchlist_activity(stream_table(spark, folder, "interactions"), watchlist)
    run_with_state(spark, sinks.to_batch_folders(counts, f"{work}/snapshots", f"{work}/checkpoint",
                                                 output_mode="complete"))
    return sinks.read_latest_batch(spark, f"{work}/snapshots")


def watchlist_activity_table(spark: SparkSession, folder: str) -> DataFrame:
    """Watch-list activity over the stored table."""
    return watchlist_activity(interactions(spark, folder), read_table(spark, folder, "watchlist"))


def interaction_type_counts(df: DataFrame) -> DataFrame:
    """Rows per exact interaction code, null its own group."""
    return df.groupBy("interaction").agg(F.count(F.lit(1)).alias("n"))


def late_interaction_counts_complete(df: DataFrame) -> DataFrame:
    """Rows per 10-minute window of event time and code, late rows included."""
    return tumbling_aggregate(df, "ts", TEN_MINUTES, ["interaction"], [Agg("n", "count")],
                              start_col="window_start")


def late_interaction_counts_append(df: DataFrame, delay_s: int = 300,
                                   batch_size_s: int = HOUR) -> DataFrame:
    """Per 10-minute window and code, the rows a 5-minute watermark keeps.

    Micro-batches are the arrival hours of ``arrived_at``.  A batch's
    watermark is the largest event time of all earlier batches minus the
    delay; a row is dropped when its window ends at or before it.  This is
    the table form of a watermarked append-mode stream with those batches.
    """
    rows = df.where(F.col("ts").isNotNull()).withColumn(
        "_batch", bucket_start("arrived_at", batch_size_s))
    batch_max = materialize(rows.groupBy("_batch").agg(F.max("ts").alias("_max_ts")))
    earlier = Window.orderBy("_batch").rowsBetween(Window.unboundedPreceding, -1)
    marks = batch_max.select(
        "_batch", (F.unix_micros(F.max("_max_ts").over(earlier)) - delay_s * MICROS).alias("_wm"))
    window_end_us = F.unix_micros(bucket_start("ts", TEN_MINUTES)) + TEN_MINUTES * MICROS
    kept = (rows.join(maybe_broadcast(marks), "_batch")
            .where(F.col("_wm").isNull() | (window_end_us > F.col("_wm"))))
    return late_interaction_counts_complete(kept)


def late_counts_stream(stream: DataFrame, delay: str = "5 minutes") -> DataFrame:
    """The streaming form: watermark on ``ts``, 10-minute windows, per code."""
    win = F.window("ts", "10 minutes")
    return (stream.where(F.col("ts").isNotNull()).withWatermark("ts", delay)
            .groupBy(win.alias("_w"), "interaction").agg(F.count(F.lit(1)).alias("n"))
            .select(F.col("_w.start").alias("window_start"), "interaction", "n"))


def interaction_window_rows(df: DataFrame) -> DataFrame:
    """Every row once per 20-minute window (sliding every 10 minutes) covering it."""
    return assign_windows(df.select("user_a", "user_b", "ts", "interaction"), "ts", 1200, 600)


def approx_distinct_users_per_window(df: DataFrame, rsd: float | None = None) -> DataFrame:
    """Distinct acting users per UTC hour (exact by default, a sketch with ``rsd``)."""
    rows = df.where(F.col("ts").isNotNull() & F.col("user_a").isNotNull())
    return distinct_per_window(rows, "ts", HOUR, "user_a", "window_start", "users_est", rsd)


# --- joined keyed streams ----------------------------------------------------

def retweets_and_mentions(df: DataFrame) -> DataFrame:
    """Per hour and user, retweets made and mentions received.

    A row is either a retweet (keyed by ``user_a``) or a mention (keyed by
    ``user_b``), so both sides come from one scan and one aggregation, without
    join state.  A zero count means that side has no row.
    """
    retweet = F.col("interaction") == "RT"
    keyed = (df.where(F.col("ts").isNotNull() & F.col("interaction").isin("RT", "MT"))
             .select("ts", F.when(retweet, F.col("user_a")).otherwise(F.col("user_b")).alias("user_id"),
                     retweet.alias("_rt")))
    return (keyed.where(F.col("user_id").isNotNull())
            .groupBy(bucket_start("ts", HOUR).alias("bucket_start"), "user_id")
            .agg(F.count_if("_rt").alias("retweets"), F.count_if(~F.col("_rt")).alias("mentions")))


def _sides(df: DataFrame, keep: F.Column) -> DataFrame:
    both = retweets_and_mentions(df).where(keep)
    return both.select("bucket_start", "user_id",
                       F.when(F.col("retweets") > 0, F.col("retweets")).alias("retweets"),
                       F.when(F.col("mentions") > 0, F.col("mentions")).alias("mentions"))


def retweet_mention_inner(df: DataFrame) -> DataFrame:
    """Users who both retweeted and were mentioned in the hour."""
    return _sides(df, (F.col("retweets") > 0) & (F.col("mentions") > 0))


def retweet_mention_left(df: DataFrame) -> DataFrame:
    """Users who retweeted, with mentions received if any."""
    return _sides(df, F.col("retweets") > 0)


def retweet_mention_right(df: DataFrame) -> DataFrame:
    """Users who were mentioned, with retweets made if any."""
    return _sides(df, F.col("mentions") > 0)


def retweet_mention_full(df: DataFrame) -> DataFrame:
    """Users who retweeted or were mentioned, both counts where present."""
    return _sides(df, F.lit(True))


def windowed_stream_join(df: DataFrame, short_s: int = 2400, long_s: int = 12000,
                         tick_s: int = TEN_MINUTES) -> DataFrame:
    """At each tick, users with retweets in the short window and mentions in the long one.

    Rows are first counted per tick bucket and user.  Only the ticks with retweets in
    their short window can be in the result, so these alone are added where they hold
    no rows, and both windows are summed over a user's buckets in order of time.
    """
    retweet = F.col("interaction") == "RT"
    keyed = (df.where(F.col("ts").isNotNull() & F.col("interaction").isin("RT", "MT"))
             .select("ts", F.when(retweet, F.col("user_a")).otherwise(F.col("user_b")).alias("user_id"),
                     retweet.alias("_retweet")))
    per_tick = (keyed.where(F.col("user_id").isNotNull())
                .groupBy(bucket_start("ts", tick_s).alias("_b"), "user_id")
                .agg(F.count_if("_retweet").alias("_rt"), F.count_if(~F.col("_retweet")).alias("_mt")))
    long_ticks = long_s // tick_s
    short_ticks = min(short_s // tick_s, long_ticks)
    covered = F.when(F.col("_rt") > 0, F.sequence(F.lit(0), F.lit(short_ticks - 1))).otherwise(F.array(F.lit(0)))
    ticks = per_tick.select("user_id", "_rt", "_mt", "_b", F.explode(covered).alias("_k")).select(
        "user_id", (F.unix_seconds("_b") + F.col("_k") * tick_s).alias("_tick"),
        *[F.when(F.col("_k") == 0, F.col(c)).otherwise(0).alias(c) for c in ("_rt", "_mt")])
    by_time = Window.partitionBy("user_id").orderBy("_tick")
    joined = ticks.select(
        "user_id", "_tick", F.lead("_tick").over(by_time).alias("_next"),
        F.sum("_rt").over(by_time.rangeBetween((1 - short_ticks) * tick_s, 0)).alias("short_n"),
        F.sum("_mt").over(by_time.rangeBetween((1 - long_ticks) * tick_s, 0)).alias("long_n"))
    # Of several rows of a tick, all with the same sums, the last one stays.
    return (joined.where((F.col("short_n") >= 1) & (F.col("long_n") >= 1) & ~F.col("_next").eqNullSafe(F.col("_tick")))
            .select(F.timestamp_seconds(F.col("_tick") + tick_s).alias("window_end"), "user_id", "short_n", "long_n"))


def retweet_influence(df: DataFrame) -> DataFrame:
    """Influence of every user in the retweet network; a retweet by an influential user weighs more."""
    retweets = df.where((F.col("interaction") == "RT") & F.col("user_a").isNotNull() & F.col("user_b").isNotNull())
    scores = influence_scores(retweets.select(F.col("user_a").alias("source"), F.col("user_b").alias("target")))
    return scores.withColumnRenamed("node", "user_id")


# --- replay, fan-out and state -----------------------------------------------

def interaction_backfill(df: DataFrame) -> DataFrame:
    """Per stored file in landing order: batch number, rows and running rows.

    Files are numbered by ``arrived_at`` then ``src_file``; numbering and the
    running sum run per landing day in parallel, with per-day offsets added.
    """
    files = (df.groupBy("src_file", "arrived_at").agg(F.count(F.lit(1)).alias("rows"))
             .withColumn("_day", bucket_start("arrived_at", 86400)))
    numbered = ordered_running_total(files, ["arrived_at", "src_file"], "rows", "_day",
                                     number_col="batch_no", total_col="running_rows")
    return numbered.select("batch_no", "src_file", "arrived_at", "rows", "running_rows")


class BackfillReport:
    """Records each replayed micro-batch: its file, its rows and the rows up to it.

    The running total is noted while a report is written.  Only after a restart is it read
    from the report of the batch before, so a retried batch reports the same.
    """

    def __init__(self, path: str) -> None:
        self.path = path
        self.totals: dict[int, int] = {}

    def total_after(self, spark: SparkSession, batch_id: int) -> int:
        if batch_id < 0:
            return 0
        if batch_id not in self.totals:
            report = spark.read.parquet(sinks.batch_path(self.path, batch_id))
            self.totals = {batch_id: report.agg(F.max("running_rows")).first()[0]}
        return self.totals[batch_id]

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        before = self.total_after(batch.sparkSession, batch_id - 1)
        # A batch is one file, so this is one row.
        file = batch.agg(F.min("src_file").alias("src_file"), F.min("arrived_at").alias("arrived_at"),
                         F.count(F.lit(1)).alias("rows"))
        report = file.select(F.lit(batch_id + 1).cast("bigint").alias("batch_no"), "src_file", "arrived_at", "rows",
                             (F.col("rows") + before).alias("running_rows"))
        written = Observation()
        sinks.write_batch(report.observe(written, F.max("running_rows").alias("total")), self.path, batch_id)
        self.totals = {batch_id: written.get["total"]}


def replay_files(spark: SparkSession, source_folder: str, schema: str, report_path: str,
                 checkpoint: str, glob: str = "*.parquet"):
    """Replay stored files as a finite stream, one file per micro-batch.

    Files are taken oldest first (by modification time) and the query stops
    by itself when all stored files are processed.
    """
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", "1")
              .option("pathGlobFilter", glob).parquet(source_folder))
    return run_until_done(stream.writeStream.option("checkpointLocation", checkpoint)
                          .foreachBatch(BackfillReport(report_path)))


def backfill_files(spark: SparkSession, source_folder: str) -> DataFrame:
    """Replay the interaction files of a folder; return batch number, rows and running rows of each."""
    work = new_work_dir(spark, "interaction_backfill")
    replay_files(spark, source_folder, SCHEMAS["interactions"], f"{work}/report", f"{work}/checkpoint")
    return sinks.read_batches(spark, f"{work}/report")


def run_interaction_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Send the interaction stream to a raw Parquet copy and to running code counts.

    Two queries over the same source, each with its own checkpoint; the raw
    copy is returned, the counts stay in ``<work>/counts``.
    """
    work = new_work_dir(spark, "interaction_fanout")
    source = stream_table(spark, folder, "interactions")
    raw = sinks.to_parquet(source.select(*RAW_COLUMNS), f"{work}/raw", f"{work}/raw_checkpoint")
    counts = sinks.to_batch_folders(interaction_type_counts(source), f"{work}/counts",
                                    f"{work}/counts_checkpoint", output_mode="update")
    run_until_done(raw)
    run_with_state(spark, counts)
    return spark.read.schema(", ".join([
        "user_a bigint", "user_b bigint", "ts timestamp", "interaction string",
        "src_file string", "arrived_at timestamp"])).parquet(f"{work}/raw")


def follow_idle_state(stream: DataFrame, idle_hours: int = 3) -> DataFrame:
    """Keep the idle-evicting counts as stream state until the stored files are read.

    Returns the hours closed so far; ``user_idle_state`` gives the same over a table.
    """
    spark = stream.sparkSession
    work = new_work_dir(spark, "user_idle_state_stream")
    run_with_state(spark, sinks.to_batch_folders(idle_state_stream(stream, idle_buckets=idle_hours), f"{work}/hours",
                                                 f"{work}/checkpoint"))
    return sinks.read_batches(spark, f"{work}/hours")


def user_idle_state(df: DataFrame, idle_hours: int = 3) -> DataFrame:
    """Per hour, every user in state with their running count, evicted when idle."""
    counts = (df.where(F.col("ts").isNotNull() & F.col("user_a").isNotNull())
              .groupBy(bucket_start("ts", HOUR).alias("bucket_start"),
                       F.col("user_a").alias("user_id"))
              .agg(F.count(F.lit(1)).alias("n")))
    return idle_evicting_counts(counts, "user_id", "bucket_start", "n", HOUR, idle_hours)


# --- runners over stored tables ----------------------------------------------

def run_interaction_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    return interaction_type_counts(interactions(spark, folder))


def run_late_interaction_counts_append(spark: SparkSession, folder: str) -> DataFrame:
    return late_interaction_counts_append(interactions(spark, folder))


def run_late_interaction_counts_complete(spark: SparkSession, folder: str) -> DataFrame:
    """The complete-mode stream: every window is kept, late rows included."""
    work = new_work_dir(spark, "late_interaction_counts_complete")
    counts = late_interaction_counts_complete(stream_table(spark, folder, "interactions"))
    run_with_state(spark, sinks.to_batch_folders(counts, f"{work}/snapshots", f"{work}/checkpoint",
                                                 output_mode="complete"))
    return sinks.read_latest_batch(spark, f"{work}/snapshots")


def run_retweet_mention_inner(spark: SparkSession, folder: str) -> DataFrame:
    return retweet_mention_inner(interactions(spark, folder))


def run_retweet_mention_left(spark: SparkSession, folder: str) -> DataFrame:
    return retweet_mention_left(interactions(spark, folder))


def run_retweet_mention_right(spark: SparkSession, folder: str) -> DataFrame:
    return retweet_mention_right(interactions(spark, folder))


def run_retweet_mention_full(spark: SparkSession, folder: str) -> DataFrame:
    return retweet_mention_full(interactions(spark, folder))


def run_windowed_stream_join(spark: SparkSession, folder: str) -> DataFrame:
    return windowed_stream_join(interactions(spark, folder))


def run_interaction_window_rows(spark: SparkSession, folder: str) -> DataFrame:
    return interaction_window_rows(interactions(spark, folder))


def run_interaction_backfill(spark: SparkSession, folder: str) -> DataFrame:
    return interaction_backfill(interactions(spark, folder))


def run_approx_distinct_users_per_window(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_users_per_window(interactions(spark, folder))


def run_retweet_influence(spark: SparkSession, folder: str) -> DataFrame:
    return retweet_influence(interactions(spark, folder))


def run_user_idle_state(spark: SparkSession, folder: str) -> DataFrame:
    return user_idle_state(interactions(spark, folder))


# --- the same results stated in DuckDB SQL over the stored tables -------------

INTERACTION_INGEST_SQL = """
SELECT user_a, user_b, ts, interaction, src_file FROM interactions
WHERE user_a IS NOT NULL AND user_b IS NOT NULL AND ts IS NOT NULL
  AND interaction IN ('RT', 'MT', 'RE')
"""

MENTIONED_USERS_SQL = "SELECT user_b FROM interactions WHERE interaction = 'MT'"

WATCHLIST_ACTIVITY_SQL = """
SELECT to_timestamp(start_s) AS window_start, to_timestamp(start_s + 3600) AS window_end,
       user_a, count(*) AS n
FROM (SELECT user_a, (epoch_us(ts) // 600000000 - i) * 600 AS start_s
      FROM interactions, range(6) r(i)
      WHERE ts IS NOT NULL AND user_a IN (SELECT user_id FROM watchlist))
GROUP BY start_s, user_a
"""

INTERACTION_TYPE_COUNTS_SQL = "SELECT interaction, count(*) AS n FROM interactions GROUP BY 1"

LATE_INTERACTION_COUNTS_COMPLETE_SQL = """
SELECT to_timestamp(epoch_us(ts) // 600000000 * 600) AS window_start, interaction, count(*) AS n
FROM interactions WHERE ts IS NOT NULL GROUP BY 1, 2
"""

LATE_INTERACTION_COUNTS_APPEND_SQL = """
WITH r AS (
  SELECT *, epoch_us(arrived_at) // 3600000000 AS b FROM interactions WHERE ts IS NOT NULL
), m AS (
  SELECT b, max(epoch_us(ts) - 300000000)
            OVER (ORDER BY b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
  FROM (SELECT b, max(ts) AS ts FROM r GROUP BY b)
)
SELECT to_timestamp(epoch_us(ts) // 600000000 * 600) AS window_start, interaction, count(*) AS n
FROM r JOIN m USING (b)
WHERE m.wm IS NULL OR (epoch_us(ts) // 600000000 * 600 + 600) * 1000000 > m.wm
GROUP BY 1, 2
"""

_RETWEETS_MENTIONS = """
WITH l AS (
  SELECT epoch_us(ts) // 3600000000 AS h, user_a AS user_id, count(*) AS retweets
  FROM interactions WHERE ts IS NOT NULL AND interaction = 'RT' AND user_a IS NOT NULL
  GROUP BY 1, 2
), r AS (
  SELECT epoch_us(ts) // 3600000000 AS h, user_b AS user_id, count(*) AS mentions
  FROM interactions WHERE ts IS NOT NULL AND interaction = 'MT' AND user_b IS NOT NULL
  GROUP BY 1, 2
)
SELECT to_timestamp(coalesce(l.h, r.h) * 3600) AS bucket_start,
       coalesce(l.user_id, r.user_id) AS user_id, l.retweets, r.mentions
"""

RETWEET_MENTION_INNER_SQL = _RETWEETS_MENTIONS + "FROM l JOIN r USING (h, user_id)"
RETWEET_MENTION_LEFT_SQL = _RETWEETS_MENTIONS + "FROM l LEFT JOIN r USING (h, user_id)"
RETWEET_MENTION_RIGHT_SQL = _RETWEETS_MENTIONS + "FROM l RIGHT JOIN r USING (h, user_id)"
RETWEET_MENTION_FULL_SQL = _RETWEETS_MENTIONS + "FROM l FULL JOIN r USING (h, user_id)"

WINDOWED_STREAM_JOIN_SQL = """
WITH s AS (
  SELECT (epoch_us(ts) // 600000000 + 1 + i) * 600 AS end_s, user_a AS user_id, count(*) AS short_n
  FROM interactions, range(4) r(i)
  WHERE ts IS NOT NULL AND interaction = 'RT' AND user_a IS NOT NULL GROUP BY 1, 2
), l AS (
  SELECT (epoch_us(ts) // 600000000 + 1 + i) * 600 AS end_s, user_b AS user_id, count(*) AS long_n
  FROM interactions, range(20) r(i)
  WHERE ts IS NOT NULL AND interaction = 'MT' AND user_b IS NOT NULL GROUP BY 1, 2
)
SELECT to_timestamp(end_s) AS window_end, user_id, short_n, long_n FROM s JOIN l USING (end_s, user_id)
"""

INTERACTION_WINDOW_ROWS_SQL = """
SELECT to_timestamp(start_s) AS window_start, to_timestamp(start_s + 1200) AS window_end,
       user_a, user_b, ts, interaction
FROM (SELECT *, (epoch_us(ts) // 600000000 - i) * 600 AS start_s
      FROM interactions, range(2) r(i) WHERE ts IS NOT NULL)
"""

INTERACTION_BACKFILL_SQL = """
SELECT row_number() OVER w AS batch_no, src_file, arrived_at, rows,
       CAST(sum(rows) OVER w AS BIGINT) AS running_rows
FROM (SELECT src_file, arrived_at, count(*) AS rows FROM interactions GROUP BY 1, 2)
WINDOW w AS (ORDER BY arrived_at, src_file ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

INTERACTION_FANOUT_SQL = "SELECT user_a, user_b, ts, interaction, src_file, arrived_at FROM interactions"

USER_IDLE_STATE_SQL = """
WITH c AS (
  SELECT user_a AS user_id, epoch_us(ts) // 3600000000 AS h, count(*) AS n
  FROM interactions WHERE ts IS NOT NULL AND user_a IS NOT NULL GROUP BY 1, 2
), s AS (
  SELECT *, lead(h) OVER (PARTITION BY user_id ORDER BY h) AS next_h,
         CASE WHEN h - lag(h) OVER (PARTITION BY user_id ORDER BY h) <= 3 THEN 0 ELSE 1 END AS new_life
  FROM c
), l AS (
  SELECT *, sum(new_life) OVER (PARTITION BY user_id ORDER BY h) AS life FROM s
), t AS (
  SELECT *, sum(n) OVER (PARTITION BY user_id, life ORDER BY h) AS total FROM l
), last AS (SELECT max(h) AS last_h FROM c)
SELECT to_timestamp(g.h * 3600) AS bucket_start, t.user_id, CAST(t.total AS BIGINT) AS n
FROM t, last,
     LATERAL (SELECT t.h + k AS h FROM range(3) r(k)) g
WHERE g.h <= last.last_h AND (t.next_h IS NULL OR g.h < t.next_h)
"""
