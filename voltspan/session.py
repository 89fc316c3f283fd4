"""Session settings and shared storage locations used by the jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Session times are zone-less clock times; pinning the session zone to UTC keeps
# hour truncation, calendar parts and timestamp arithmetic free of DST shifts.
SESSION_TIME_ZONE = "UTC"

# Hourly tables and packed series compress so well that their rows take up to forty times
# their file size in memory. Small splits, and row groups that fit them, bound what a task holds.
SPLIT_BYTES = 16 << 20
ROW_GROUP_BYTES = 8 << 20


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the settings every job relies on (UTC clock, adaptive execution, small splits)."""
    spark.conf.set("spark.sql.session.timeZone", SESSION_TIME_ZONE)
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(SPLIT_BYTES))
    return spark


def local_session(app_name: str = "voltspan", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session for development and tests (UI off, UTC, AQE on)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", SESSION_TIME_ZONE)
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    On a cluster this setting must name shared storage. Only a local-mode
    session without the setting gets a fresh scratch folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="voltspan-ckpt-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint root."""
    return f"{shared_checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df, purpose: str):
    """Write a DataFrame as Parquet under the shared checkpoint root and read it back.

    Used where a derived table feeds several later plans (the panel, the feature
    table): the lineage is cut, the table survives executor loss, and later
    scans get column pruning and filter pushdown.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    df.write.mode("error").parquet(path)
    return spark.read.parquet(path)


_STORED: dict[tuple, str] = {}


def source_version(spark: SparkSession, path: str) -> tuple[int, int, int]:
    """Modification time, bytes and number of files of a table; they change when the table does."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    content = store.getContentSummary(place)
    return store.getFileStatus(place).getModificationTime(), content.getLength(), content.getFileCount()


def stored(spark: SparkSession, name: str, source: str, build, check=None):
    """A table derived from the one at ``source``, written once per session and version of it, then reused.

    ``check`` gets the written table and raises if no job may use it.
    """
    key = (spark.sparkContext.applicationId, name, source, *source_version(spark, source))
    if key not in _STORED:
        path = new_work_dir(spark, name)
        build().write.mode("error").option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
        if check is not None:
            check(spark.read.parquet(path))
        _STORED[key] = path
    return spark.read.parquet(_STORED[key])
