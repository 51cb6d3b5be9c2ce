"""Session helpers: a tuned session builder and the shared work folder.

Iterative jobs cut their lineage by writing each intermediate table to a
folder every executor can read.  That folder is the one the cluster names in
``spark.checkpoint.dir``; the library reads it from the session and only
falls back to a private temporary folder when Spark runs in local mode and
no folder was configured.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "hexflow", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session configured for the library's workloads.

    Adaptive execution coalesces small shuffles, turns joins whose measured
    build side is small into broadcast joins, and splits skewed join
    partitions (one hot fire can hold a large share of all detections).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables (``spark.checkpoint.dir``).

    Raises when the folder is unset on a cluster: a machine-local folder
    would not survive the loss of the executor that wrote it.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if sc.master.startswith("local"):
        local = tempfile.mkdtemp(prefix="hexflow-checkpoints-")
        sc.setCheckpointDir(local)
        return sc.getCheckpointDir().rstrip("/")
    raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared folder."""
    return f"{shared_dir(spark)}/hexflow-{purpose}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, through the Hadoop file system of the path."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it is missing)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(jpath)]


def file_versions(spark: SparkSession, path: str) -> list[str]:
    """Name, size and modification time of every file under ``path``, sorted: another list means other data."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = []
    files = fs.listFiles(jpath, True)
    while files.hasNext():
        status = files.next()
        found.append(f"{status.getPath().getName()} {status.getLen()} {status.getModificationTime()}")
    return sorted(found)
