"""Session set-up and the shared work folder.

Jobs that write intermediate tables, stream checkpoints or sink output put
them below the folder named by ``spark.checkpoint.dir``.  On a cluster this
must be a shared file system (HDFS, S3, ...); it is read from the session and
only filled in with a fresh local folder when Spark runs in local mode and
nobody set it.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Frees the shuffle files of a query when it ends.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Settings every job relies on: UTC for the few calendar operations, adaptive
# execution for partition coalescing and skew splitting.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "streamlens",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or get) a session configured for the jobs of this library."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    In local mode an unset value is replaced by a new temporary folder; on a
    cluster an unset value is an error, because a machine-local folder would
    not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
    if root:
        if root.startswith("file:"):
            root = root[len("file:"):]
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, S3, ...) so checkpoints and written tables survive executor loss")
    root = tempfile.mkdtemp(prefix="streamlens-")
    sc.setCheckpointDir(root)
    return root


def materialize(df: DataFrame, name: str = "intermediate") -> DataFrame:
    """Compute ``df`` once, write it as a Parquet table in the shared work
    folder and return the table, cutting the lineage.

    Used for small intermediate results that a job reads more than once (for
    a scalar, a size check and the main plan), so the raw input is scanned
    once.  Unlike an eager ``checkpoint()``, which runs the plan a second time
    to write it unless it is cached, this is a single job, and the written
    table survives the loss of executors.  Nothing reads the step's shuffle
    files once the table is there, so they are freed at once and a job of
    many steps holds the files of one step at a time.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.parquet(path)


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of a job below the checkpoint root."""
    path = os.path.join(checkpoint_root(spark), "streamlens", job, uuid.uuid4().hex)
    return path


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of a local session.

    Jobs that run Python on executors (pandas functions, per-partition
    writers) pickle references to this package's functions.  In local mode
    the package is zipped once per application and added with ``addPyFile``.
    On a cluster the package is expected on the executors already, shipped
    at submit time with ``--py-files`` (or installed in their environment).
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED or not sc.master.startswith("local"):
        return
    import zipfile

    package_dir = os.path.dirname(os.path.abspath(__file__))
    handle, archive = tempfile.mkstemp(prefix="streamlens-", suffix=".zip")
    os.close(handle)
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
