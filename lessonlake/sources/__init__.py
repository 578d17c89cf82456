"""Readers for the raw inputs: JSON-line logs, dimension dumps, topics and IP ranges.

Every raw input is stored as a table under one root folder, one Parquet dataset
per name (``<root>/<name>.parquet``). Readers select only the columns a job
needs, so Parquet scans stay pruned, and apply simple filters (such as the dump
file name of ``dim_log``) where they can be pushed into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


# Known layouts of the raw tables; declaring them skips schema inference (a footer
# read per file on the driver) every time a job opens a table.
LOG_SCHEMA = "value string"
DUMP_SCHEMA = "log string, value string"
TOPIC_SCHEMA = "kafka_partition int, kafka_offset bigint, kafka_ts timestamp, value string"
IP_RANGES_SCHEMA = "start_ip bigint, end_ip bigint, region string"
RAW_SCHEMAS = {
    "member_log": LOG_SCHEMA, "member_regtype_log": LOG_SCHEMA, "member_paymoney_log": LOG_SCHEMA,
    "quiz_answer_log": LOG_SCHEMA, "course_cart_log": LOG_SCHEMA, "course_pay_log": LOG_SCHEMA,
    "dim_log": DUMP_SCHEMA, "register_topic": TOPIC_SCHEMA, "qz_log_topic": TOPIC_SCHEMA,
    "page_topic": TOPIC_SCHEMA, "ip_ranges": IP_RANGES_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None,
               files: list[str] | None = None) -> DataFrame:
    """A raw table by name, pruned to ``columns`` and limited to some of its ``files`` when given."""
    reader = spark.read
    if name in RAW_SCHEMAS:
        reader = reader.schema(RAW_SCHEMAS[name])
    df = reader.parquet(*(files or [table_path(root, name)]))
    return df.select(*columns) if columns else df


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over the whole cluster when the scan yields fewer splits than cores.

    Parsing text is CPU-bound; a log stored as few large row groups would
    otherwise be decoded by a handful of tasks. Well-split inputs are returned
    untouched (no shuffle).
    """
    want = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(want) if df.rdd.getNumPartitions() < want else df


def read_log(spark: SparkSession, root: str, name: str, files: list[str] | None = None) -> DataFrame:
    """A JSON-line log: one text line per row in column ``value``, spread for parsing."""
    return spread(read_table(spark, root, name, ["value"], files))


def read_dump(spark: SparkSession, root: str, log_name: str, files: list[str] | None = None) -> DataFrame:
    """Lines of one dimension dump file (``dim_log`` rows whose ``log`` is ``log_name``)."""
    return read_table(spark, root, "dim_log", ["log", "value"], files).where(F.col("log") == log_name).select("value")


def read_topic(spark: SparkSession, root: str, topic: str) -> DataFrame:
    """A topic captured as a table: kafka_partition, kafka_offset, kafka_ts, value."""
    return spread(read_table(spark, root, topic, ["kafka_partition", "kafka_offset", "kafka_ts", "value"]))


def read_ip_ranges(spark: SparkSession, root: str) -> DataFrame:
    """IPv4 ranges as numbers (inclusive, disjoint) with a pipe-separated region."""
    return read_table(spark, root, "ip_ranges", ["start_ip", "end_ip", "region"])


def table_files(spark: SparkSession, root: str, name: str) -> dict[str, str]:
    """Path of each file of a raw table, with its size and latest change."""
    files = spark.read.format("binaryFile").load(table_path(root, name)).select("path", "length", "modificationTime")
    return {row.path: f"{row.length}-{row.modificationTime.timestamp()}" for row in files.collect()}


def table_state(spark: SparkSession, root: str, name: str) -> str:
    """Size, file count and latest change of a raw table, to tell whether it has changed."""
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(root, name))
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    summary = fs.getContentSummary(path)
    return f"{summary.getLength()}-{summary.getFileCount()}-{fs.getFileStatus(path).getModificationTime()}"


def dump_sizes(spark: SparkSession, root: str, dt: str | None = None) -> dict[str, tuple[int, int]]:
    """Lines and bytes of each dimension dump in ``dim_log``: one cheap scan, no JSON parsing.

    A table derived from one dump with at most one row per line is bounded by
    these figures, which lets joins broadcast it without computing it first. With
    ``dt`` they bound the rows of that day: its lines hold the day's text, unless
    they spell digits as escapes, so lines with such escapes count for every day.
    """
    lines = read_table(spark, root, "dim_log", ["log", "value"])
    if dt:
        lines = lines.where(F.col("value").contains(dt) | F.col("value").contains("\\u003"))
    rows = (lines.groupBy("log")
            .agg(F.count(F.lit(1)).alias("n"), F.sum(F.octet_length("value")).alias("b")).collect())
    return {r["log"]: (int(r["n"]), int(r["b"] or 0)) for r in rows}
