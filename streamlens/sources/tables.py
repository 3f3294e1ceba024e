"""Batch and streaming readers with fixed, declared schemas.

A stream never infers its schema: every reader here takes a declared
``StructType`` (or DDL string), so empty micro-batches and schema drift in
new files cannot change the shape of a running query.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

# Declared schemas of the input tables, as DDL.
SCHEMAS: dict[str, str] = {
    "interactions": "user_a bigint, user_b bigint, ts timestamp, interaction string, "
                    "src_file string, arrived_at timestamp",
    "access_log": "log_file string, line_no int, arrived_at timestamp, line string",
    "messages": "seq bigint, received_at timestamp, payload string",
    "text_lines": "src_file string, line_no int, arrived_at timestamp, value string",
    "number_lines": "src_file string, line_no int, arrived_at timestamp, value string",
    "broker_records": "topic string, partition int, offset bigint, key binary, value binary, "
                      "timestamp timestamp",
    "trade_orders": "order_time string, order_id bigint, customer_id bigint, qty int, "
                    "price float, side string",
    "customer_flags": "customer_id bigint, is_good boolean",
    "trips": "pickup_timestamp bigint, vendor_id string, rate_code string, payment_type string",
    "watchlist": "user_id bigint",
    "term_lists": "list_name string, term string",
    "ip_lists": "version int, valid_from timestamp, valid_to timestamp, ip string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table as a batch DataFrame with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


# Files per micro-batch of a table stream: bounds the size of a batch when a
# first run meets a large backlog of files.
DEFAULT_FILES_PER_TRIGGER = 1000


def stream_table(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER) -> DataFrame:
    """Read a stored table as a file stream with its declared schema.

    The folder is watched for files named ``<name>.parquet`` (or any file
    below a ``<name>.parquet`` folder), so new files dropped there are picked
    up by a running query and a restart resumes after the files it has
    already committed to its checkpoint.  At most ``max_files_per_trigger``
    files go into one micro-batch.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # A glob path matches the table whether it is one file or a folder of part files.
    return reader.parquet(f"{folder}/{name}.parque[t]")


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """Read text files, one row per line, in a ``value`` column."""
    return spark.read.text(path)


def scan_csv(spark: SparkSession, path: str, schema: str | StructType,
             sep: str = ",", header: bool = False) -> DataFrame:
    """Read headerless (by default) CSV with a declared schema."""
    return (spark.read.schema(schema).option("sep", sep).option("header", str(header).lower())
            .option("mode", "PERMISSIVE").csv(path))


def scan_collection(spark: SparkSession, rows: Iterable, schema: str | StructType,
                    num_partitions: int | None = None) -> DataFrame:
    """Distribute a small local collection, such as a fixed lookup list."""
    df = spark.createDataFrame(list(rows), schema)
    return df.repartition(num_partitions) if num_partitions else df


def declare_external_table(spark: SparkSession, name: str, location: str,
                           fmt: str = "parquet") -> DataFrame:
    """Declare a catalog table over existing files and return it.

    The table owns no data: dropping it leaves the files in place.  An
    existing external table of that name is replaced; a table that owns its
    data is never dropped, and its name is refused.
    """
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"table {name} exists and owns its data; choose another name")
        spark.sql(f"DROP TABLE {name}")
    spark.sql(f"CREATE TABLE {name} USING {fmt} LOCATION '{location}'")
    return spark.table(name)


def stream_text_files(spark: SparkSession, folder: str,
                      max_files_per_trigger: int | None = None,
                      glob: str | None = None, line_sep: str | None = None) -> DataFrame:
    """Stream the lines of text files dropped into ``folder``.

    Unlike a classic file stream, files already present at the first start
    are read too; later runs resume from the checkpoint.
    """
    reader = spark.readStream.format("text")
    if line_sep:
        reader = reader.option("lineSep", line_sep)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(folder)


# Time format of CSV feeds: ISO-8601 with microseconds and offset.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
CSV_TIMESTAMP = r"^([0-9]{4}|\+[0-9]{5,6})-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}(Z|[+-][0-9]{2}:[0-9]{2})\z"


def stream_csv_files(spark: SparkSession, path: str, schema: str | StructType,
                     sep: str = ",", max_files_per_trigger: int | None = None,
                     glob: str | None = None) -> DataFrame:
    """Stream headerless CSV files from a folder with a declared schema.

    Malformed fields become null rather than failing the query, so the
    caller can validate and quarantine rows.  Spaces around values are kept,
    an unquoted empty field is null and a quoted empty field is an empty
    string.  Times must have the feed's format; they are read as text and cast,
    which is faster than parsing by a pattern.
    """
    declared = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    times = [f.name for f in declared if isinstance(f.dataType, TimestampType)]
    fields = StructType([StructField(f.name, StringType() if f.name in times else f.dataType) for f in declared])
    reader = (spark.readStream.schema(fields).option("sep", sep).option("header", "false").option("mode", "PERMISSIVE")
              .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.csv(path).withColumns(
        {c: F.when(F.col(c).rlike(CSV_TIMESTAMP), F.col(c).try_cast("timestamp")) for c in times})


def with_arrival_time(df: DataFrame, column: str = "arrived_at") -> DataFrame:
    """Stamp each row of a file source with the modification time of its file."""
    return df.withColumn(column, F.col("_metadata.file_modification_time"))
