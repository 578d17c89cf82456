"""Session defaults and the shared storage root.

Jobs that write tables or keep streaming state need a folder every executor can
reach. That folder is the one the cluster names in ``spark.checkpoint.dir``; the
library never invents a machine-local folder on a cluster. Only a local-mode
session without that setting (a developer laptop, a test) gets a fresh temporary
folder, which is then recorded on the session so later calls agree.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock for text times, AQE for runtime
# re-planning (partition coalescing, skew splitting), and ANSI semantics with
# explicit try_* functions for dirty input.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.compression.codec": "snappy",
    # Stream state (e.g. per learner, course and point) grows with the data; RocksDB
    # keeps it off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


# Bump when a stored table, serving table or stream state changes layout.
STORAGE_VERSION = 5


def build_session(app_name: str = "lessonlake", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """Folder for written tables and stream checkpoints.

    Read from ``spark.checkpoint.dir``. A local-mode session without it gets a new
    temporary folder (and the setting is filled in); a cluster session without it
    is an error, because a local folder would not be shared by the executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for lessonlake jobs")
    root = tempfile.mkdtemp(prefix="lessonlake-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def warehouse_root(spark: SparkSession, source_root: str) -> str:
    """Warehouse folder for tables derived from the raw data under ``source_root``.

    Each raw-data root gets its own warehouse so loads of different sources never
    overwrite each other's partitions, and each storage-format version of this
    library its own folder so stream checkpoints of another version are never
    resumed with an incompatible state layout.
    """
    tag = hashlib.sha1(source_root.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_root(spark)}/warehouse-{tag}-v{STORAGE_VERSION}"
