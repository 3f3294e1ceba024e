"""Order feed jobs: validation, upserts, good-customer filtering and windows.

Orders have ``order_time`` (text ``M/d/yyyy H:mm:ss``, UTC), ``order_id``,
``customer_id``, ``qty``, ``price`` and ``side``; customer flags say whether
a customer is good.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.functions.orders import normalise_side, parse_order_time, value_cents
from streamlens.operators.lookups import cogroup_lists, keep_listed, maybe_broadcast
from streamlens.operators.windows import Agg, bucket_start, sliding_aggregate
from streamlens.session import new_work_dir
from streamlens.sources.tables import read_table, stream_table
from streamlens.streaming import sinks
from streamlens.streaming.runner import run_until_done, run_with_state

ORDER_COLUMNS = ["order_time", "order_id", "customer_id", "qty", "price", "side"]
TABLE_COLUMNS = ["order_id", "customer_id", "order_ts", "qty", "price", "side"]
TABLE_SCHEMA = ("order_id bigint, customer_id bigint, order_ts timestamp, qty int, "
                "price float, side string")
SIDES = ["buy", "sell"]


def trade_orders(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "trade_orders")


def timed(orders: DataFrame) -> DataFrame:
    """Orders with a parsed ``order_ts``; orders without a real time are dropped."""
    return (orders.withColumn("order_ts", parse_order_time("order_time"))
            .where(F.col("order_ts").isNotNull()))


def good_customers(flags: DataFrame) -> DataFrame:
    return flags.where(F.col("is_good") == F.lit(True)).select("customer_id")


# --- ingestion with upsert ---------------------------------------------------

def validated(orders: DataFrame) -> DataFrame:
    """Orders with ``order_ts``, normalised ``side`` and a ``valid`` flag."""
    side = normalise_side("side")
    checked = orders.select(*ORDER_COLUMNS, parse_order_time("order_time").alias("order_ts"),
                            side.alias("norm_side"))
    valid = (F.col("order_ts").isNotNull() & (F.col("qty") >= 1) & F.col("price").isNotNull()
             & (F.col("price") >= 0) & F.col("norm_side").isin(*SIDES))
    return checked.withColumn("valid", F.coalesce(valid, F.lit(False)))


def upsert_batch(batch: DataFrame, table_path: str, quarantine_path: str, batch_id: int) -> None:
    """Merge one micro-batch into the orders table, keyed by ``order_id``.

    Rejected rows go to quarantine.  New valid orders are those whose id is
    neither earlier in the table nor repeated within the batch; they are
    written to the batch's own folder, so a retried batch rewrites the same
    rows and a replayed order is never stored twice.
    """
    spark = batch.sparkSession
    checked = validated(batch).persist()
    try:
        sinks.write_batch(checked.where(~F.col("valid")).select(*ORDER_COLUMNS),
                          quarantine_path, batch_id)
        fresh = (checked.where("valid")
                 .select("order_id", "customer_id", "order_ts", "qty", "price",
                         F.col("norm_side").alias("side"))
                 .dropDuplicates(["order_id"]))
        try:
            stored = (spark.read.schema(f"{TABLE_SCHEMA}, batch_id bigint").parquet(table_path)
                      .where(F.col("batch_id") < batch_id).select("order_id"))
            # Only stored ids that occur in this batch matter: a semi join with
            # the batch's ids (broadcast when they fit) scans one column of the
            # table instead of shuffling all of it.
            seen = stored.join(maybe_broadcast(fresh.select("order_id")), "order_id", "left_semi")
            fresh = fresh.join(seen, "order_id", "left_anti")
        except Exception as err:  # the table does not exist before its first batch
            if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
                raise
        sinks.write_batch(fresh, table_path, batch_id)
    finally:
        checked.unpersist()


def upsert_stream(stream: DataFrame) -> DataFrame:
    """Run the validate-quarantine-upsert job over an order stream (Parquet or
    CSV files) until the stored files are processed; return the orders table."""
    spark = stream.sparkSession
    work = new_work_dir(spark, "order_ingest")
    table, quarantine = f"{work}/orders", f"{work}/quarantine"
    run_until_done(stream.writeStream.option("checkpointLocation", f"{work}/checkpoint")
                   .foreachBatch(lambda df, bid: upsert_batch(df, table, quarantine, bid)))
    return sinks.read_batches(spark, table, TABLE_SCHEMA).select(*TABLE_COLUMNS)


def run_order_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream orders, quarantine bad rows and upsert the rest by order id."""
    return upsert_stream(stream_table(spark, folder, "trade_orders"))


def order_ingest(orders: DataFrame) -> DataFrame:
    """The orders table over a static input: one row per valid order id."""
    return (validated(orders).where("valid")
            .select("order_id", "customer_id", "order_ts", "qty", "price",
                    F.col("norm_side").alias("side"))
            .dropDuplicates(["order_id"]))


# --- good customers ----------------------------------------------------------

def good_customer_orders(orders: DataFrame, flags: DataFrame) -> DataFrame:
    """Orders whose customer is flagged good, all columns unchanged."""
    return keep_listed(orders, good_customers(flags), ["customer_id"]).select(*ORDER_COLUMNS)


def good_customer_window_orders(orders: DataFrame, flags: DataFrame) -> DataFrame:
    """Good customers' orders and quantity per 20-minute window sliding every 10."""
    good = keep_listed(timed(orders), good_customers(flags), ["customer_id"])
    return sliding_aggregate(good, "order_ts", 1200, 600, [],
                             [Agg("orders", "count"),
                              Agg("qty", "sum", F.col("qty").cast("bigint"))])


# --- counts and windows ------------------------------------------------------

def buy_sell_counts(orders: DataFrame) -> DataFrame:
    """Orders per exact side value, null its own group."""
    return orders.groupBy("side").agg(F.count(F.lit(1)).alias("n"))


def side_counts_stream(stream: DataFrame) -> DataFrame:
    """Side counts of an order stream in complete output mode; return the final counts."""
    spark = stream.sparkSession
    work = new_work_dir(spark, "buy_sell_counts")
    run_with_state(spark, sinks.to_batch_folders(buy_sell_counts(stream), f"{work}/snapshots",
                                                 f"{work}/checkpoint", output_mode="complete"))
    return sinks.read_latest_batch(spark, f"{work}/snapshots")


def run_buy_sell_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Side counts as a complete-mode stream over the order feed."""
    return side_counts_stream(stream_table(spark, folder, "trade_orders"))


def order_sides_cogroup(orders: DataFrame) -> DataFrame:
    """Per UTC day and customer, sorted buy and sell order ids side by side."""
    sided = (timed(orders).where(F.col("side").isin(*SIDES))
             .withColumn("day_start", bucket_start("order_ts", 86400)))
    return cogroup_lists(sided, ["day_start", "customer_id"], F.col("side"), F.col("order_id"),
                         SIDES)


def bucket_max_order(orders: DataFrame) -> DataFrame:
    """Per UTC hour, the largest order by (qty, order_id)."""
    rows = timed(orders).where(F.col("qty").isNotNull())
    best = (rows.groupBy(bucket_start("order_ts", 3600).alias("bucket_start"))
            .agg(F.max(F.struct("qty", "order_id")).alias("_best")))
    return best.select("bucket_start", F.col("_best.qty").alias("qty"),
                       F.col("_best.order_id").alias("order_id"))


def order_value_by_customer_window(orders: DataFrame) -> DataFrame:
    """Orders and value in cents per customer per 30-minute window sliding every 10."""
    rows = (timed(orders).where(F.col("qty").isNotNull() & F.col("price").isNotNull())
            .withColumn("_cents", value_cents("qty", "price")))
    return sliding_aggregate(rows, "order_ts", 1800, 600, ["customer_id"],
                             [Agg("orders", "count"), Agg("value_cents", "sum", F.col("_cents"))])


# --- runners over stored tables ----------------------------------------------

def run_good_customer_orders(spark: SparkSession, folder: str) -> DataFrame:
    return good_customer_orders(trade_orders(spark, folder),
                                read_table(spark, folder, "customer_flags"))


def run_good_customer_window_orders(spark: SparkSession, folder: str) -> DataFrame:
    return good_customer_window_orders(trade_orders(spark, folder),
                                       read_table(spark, folder, "customer_flags"))


def run_order_sides_cogroup(spark: SparkSession, folder: str) -> DataFrame:
    return order_sides_cogroup(trade_orders(spark, folder))


def run_bucket_max_order(spark: SparkSession, folder: str) -> DataFrame:
    return bucket_max_order(trade_orders(spark, folder))


def run_order_value_by_customer_window(spark: SparkSession, folder: str) -> DataFrame:
    return order_value_by_customer_window(trade_orders(spark, folder))


# --- the same results stated in DuckDB SQL over the stored tables -------------

_TIMED = """
WITH o AS (
  SELECT *, CASE WHEN regexp_full_match(order_time, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}:[0-9]{2}')
                 THEN try_strptime(order_time || ' +0000', '%m/%d/%Y %H:%M:%S %z') END AS order_ts
  FROM trade_orders
)
"""

ORDER_INGEST_SQL = _TIMED + """
SELECT DISTINCT order_id, customer_id, order_ts, qty, price, lower(trim(side)) AS side FROM o
WHERE order_ts IS NOT NULL AND qty >= 1 AND price IS NOT NULL AND price >= 0
  AND lower(trim(side)) IN ('buy', 'sell')
"""

GOOD_CUSTOMER_ORDERS_SQL = """
SELECT order_time, order_id, customer_id, qty, price, side FROM trade_orders
WHERE customer_id IN (SELECT customer_id FROM customer_flags WHERE is_good)
"""

BUY_SELL_COUNTS_SQL = "SELECT side, count(*) AS n FROM trade_orders GROUP BY 1"

GOOD_CUSTOMER_WINDOW_ORDERS_SQL = _TIMED + """
SELECT to_timestamp(start_s) AS window_start, to_timestamp(start_s + 1200) AS window_end,
       count(*) AS orders, CAST(sum(qty) AS BIGINT) AS qty
FROM (SELECT qty, (epoch_us(order_ts) // 600000000 - i) * 600 AS start_s FROM o, range(2) r(i)
      WHERE order_ts IS NOT NULL
        AND customer_id IN (SELECT customer_id FROM customer_flags WHERE is_good))
GROUP BY start_s
"""

ORDER_SIDES_COGROUP_SQL = _TIMED + """
SELECT to_timestamp(epoch_us(order_ts) // 86400000000 * 86400) AS day_start, customer_id,
       coalesce(list_sort(list(order_id) FILTER (WHERE side = 'buy')), []) AS buy_ids,
       coalesce(list_sort(list(order_id) FILTER (WHERE side = 'sell')), []) AS sell_ids
FROM o WHERE order_ts IS NOT NULL AND side IN ('buy', 'sell') GROUP BY 1, 2
"""

BUCKET_MAX_ORDER_SQL = _TIMED + """
SELECT to_timestamp(epoch_us(order_ts) // 3600000000 * 3600) AS bucket_start,
       max({'qty': qty, 'order_id': order_id}).qty AS qty,
       max({'qty': qty, 'order_id': order_id}).order_id AS order_id
FROM o WHERE order_ts IS NOT NULL AND qty IS NOT NULL GROUP BY 1
"""

ORDER_VALUE_BY_CUSTOMER_WINDOW_SQL = _TIMED + """
SELECT to_timestamp(start_s) AS window_start, to_timestamp(start_s + 1800) AS window_end,
       customer_id, count(*) AS orders, CAST(sum(cents) AS BIGINT) AS value_cents
FROM (SELECT customer_id, CAST(qty AS BIGINT) * CAST(round(CAST(price AS DOUBLE) * 100) AS BIGINT) AS cents,
             (epoch_us(order_ts) // 600000000 - i) * 600 AS start_s
      FROM o, range(3) r(i)
      WHERE order_ts IS NOT NULL AND qty IS NOT NULL AND price IS NOT NULL)
GROUP BY start_s, customer_id
"""
