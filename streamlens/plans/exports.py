"""Exports of tables and parsed logs to outside stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.functions.logs import parsed_requests
from streamlens.plans.access_logs import export_records
from streamlens.session import new_work_dir
from streamlens.sources.tables import declare_external_table, read_table, table_path
from streamlens.streaming.publish import JsonLinesClientFactory, publish_partitions

TRIP_COLUMNS = ["pickup_timestamp", "vendor_id", "rate_code", "payment_type"]
EXPORT_LIMIT = 300


def trip_records(trips: DataFrame, limit: int = EXPORT_LIMIT) -> DataFrame:
    """Up to ``limit`` trips as JSON records keyed by vendor (``unknown`` if none)."""
    return trips.limit(limit).select(
        F.to_json(F.struct(*TRIP_COLUMNS)).alias("record"),
        F.coalesce(F.col("vendor_id"), F.lit("unknown")).alias("partition_key"))


def read_published(spark: SparkSession, folder: str) -> DataFrame:
    """Records written by ``JsonLinesClient``."""
    return (spark.read.schema("stream string, partition_key string, record string")
            .json(folder).select("record", "partition_key"))


def run_table_export(spark: SparkSession, folder: str, stream: str = "trips-export",
                     table: str = "trips_external") -> DataFrame:
    """Declare an external table over the stored trips and publish 300 of them.

    Records are sent from the workers with their partition key; the client
    here writes JSON lines under the work folder, and the published records
    are read back.
    """
    trips = declare_external_table(spark, table, table_path(folder, "trips"))
    records = trip_records(trips)
    out = f"{new_work_dir(spark, 'table_export')}/published"
    publish_partitions(records, JsonLinesClientFactory(out), stream)
    return read_published(spark, out)


def run_partition_writer_export(spark: SparkSession, folder: str,
                                stream: str = "access-log-export") -> DataFrame:
    """Send every parsed request as a JSON record from the workers, one client
    per partition, and read the published records back."""
    records = export_records(parsed_requests(read_table(spark, folder, "access_log")))
    out = f"{new_work_dir(spark, 'partition_writer_export')}/published"
    publish_partitions(records, JsonLinesClientFactory(out), stream)
    return read_published(spark, out)
