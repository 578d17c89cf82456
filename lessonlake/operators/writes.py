"""Table writes: partitioned overwrite, bucketed tables, versioned tables.

- Daily tables are written by name, partitioned by ``dt``/``dn`` (or ``dn``), and
  replace only the partitions present in the data (dynamic partition overwrite),
  so rerunning a day never duplicates rows and other days survive. Day and tenant are
  stored through ``stored_keys`` and have to be read through ``with_keys``.
- Output is rebalanced before writing, so each partition gets a few well-sized files
  instead of one file per task (no ``coalesce(1)``, which would funnel a whole day
  through one task). Wide tables that are well spread already are written as they are:
  moving and sorting them would cost far more than a few more files.
- Bucketed tables hash rows by a key into a fixed number of sorted buckets, so
  joins on that key need no shuffle. Bucketing lives in the catalog, so these
  tables are saved as catalog tables with an explicit location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


MAX_RECORDS_PER_FILE = 5_000_000
ESCAPE = "="
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def hadoop_path(spark: SparkSession, path: str):
    """(path, file system) objects of any storage that Spark reaches."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark._jsc.hadoopConfiguration())


def stored_keys(df: DataFrame) -> DataFrame:
    """``df`` with ``dt`` and ``dn`` as partition values.

    A partition folder cannot tell an empty text from NULL, so an empty text is stored as
    ``=``, and a text that starts with ``=`` gets another one in front.
    """
    def escaped(name: str):
        special = (F.col(name) == "") | F.col(name).startswith(ESCAPE)
        return F.when(special, F.concat(F.lit(ESCAPE), name)).otherwise(F.col(name))
    return df.withColumns({name: escaped(name) for name in ("dt", "dn") if name in df.columns})


def with_keys(stored: DataFrame) -> DataFrame:
    """Rows written through ``stored_keys`` with their own ``dt`` and ``dn`` again."""
    return stored.withColumns({name: F.regexp_replace(name, f"^{ESCAPE}", "") for name in ("dt", "dn") if name in stored.columns})


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str], keep_others: bool = True,
                         max_records_per_file: int = MAX_RECORDS_PER_FILE) -> None:
    """Replace the ``partition_by`` partitions present in ``df`` under ``path``; keep or drop the others.

    Files are capped at ``max_records_per_file`` rows so a large day is split into
    several files rather than one huge one.
    """
    (stored_keys(df).hint("rebalance", *partition_by)
       .write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic" if keep_others else "static")
       .option("maxRecordsPerFile", max_records_per_file)
       .partitionBy(*partition_by)
       .parquet(path))


def day_folder(spark: SparkSession, path: str, dt: str) -> str:
    """Folder of day ``dt`` in a table partitioned by dt, named as Spark names it."""
    name = f"{ESCAPE}{dt}" if dt == "" or dt.startswith(ESCAPE) else dt
    return f"{path}/dt={spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.escapePathName(name)}"


def overwrite_day(df: DataFrame, path: str, dt: str, max_records_per_file: int = MAX_RECORDS_PER_FILE,
                  rebalance: bool = True) -> None:
    """Replace day ``dt`` of a dt/dn-partitioned table with the rows ``df`` has for it, if any.

    Rows are rebalanced by all their columns: the tasks before may hold one tenant each, and by
    tenant alone a whole day of the largest one would then reach a single task. Without
    ``rebalance``, each task writes its own rows.
    """
    rows = stored_keys(df.where(F.col("dt") == dt).drop("dt"))
    if rebalance:
        rows = rows.hint("rebalance", *rows.columns)
    else:
        _write_side_by_side(df.sparkSession)
    (rows.write.mode("overwrite")
       .option("partitionOverwriteMode", "static")
       .option("maxRecordsPerFile", max_records_per_file)
       .partitionBy("dn")
       .parquet(day_folder(df.sparkSession, path, dt)))


def _write_side_by_side(spark: SparkSession) -> None:
    """Let a task keep the files of several tenants open, unless the session has its own number, instead of sorting its rows."""
    if int(spark.conf.get(OPEN_FILES, "0")) == 0:
        spark.conf.set(OPEN_FILES, "8")


def write_bucketed(df: DataFrame, table: str, path: str, partition_by: list[str], bucket_col: str,
                   buckets: int) -> None:
    """Save ``df`` as catalog table ``table`` at ``path``: partitioned, bucketed and sorted by ``bucket_col``.

    Rows are first clustered by (partition values, bucket id) -- the bucket id being
    the same hash Spark uses for bucketing -- so each bucket file of each
    partition is written by one task instead of one file per task and bucket.
    """
    bucket_id = F.pmod(F.hash(F.col(bucket_col)), F.lit(buckets))
    (stored_keys(df).repartition(*[F.col(c) for c in partition_by], bucket_id)
       .write.mode("overwrite")
       .option("path", path)
       .option("partitionOverwriteMode", "static")  # partitions without rows go, too
       .partitionBy(*partition_by)
       .bucketBy(buckets, bucket_col)
       .sortBy(bucket_col)
       .saveAsTable(table))


def write_version(df: DataFrame, path: str) -> None:
    """Write a complete new table version to ``path`` (a folder no reader is using)."""
    df.write.mode("overwrite").parquet(path)


class LoadMark:
    """A small file beside a written table that says from which state of its inputs it was made."""

    def __init__(self, spark: SparkSession, folder: str, state: str):
        self.spark = spark
        self.path, self.fs = hadoop_path(spark, f"{folder}/_loaded-{state}")

    def exists(self) -> bool:
        return bool(self.fs.exists(self.path))

    def set(self, note: str = "") -> None:
        out = self.fs.create(self.path)
        out.write(bytearray(note.encode()))
        out.close()

    def note(self) -> str:
        stream = self.fs.open(self.path)
        try:
            return self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
