"""Streaming sources with the topic row shape: kafka_partition, kafka_offset, kafka_ts, value.

Production reads Kafka; files with the same four columns (a topic captured to
Parquet) serve replays and tests. Either way, progress lives in the query's
checkpoint, so a restarted job resumes where it stopped without recounting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lessonlake.sources import TOPIC_SCHEMA

BACKLOG = {"availableNow": True}  # trigger of a run that ends once everything available is processed


def file_topic_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of a captured topic (a folder of files, or one file).

    A file source watches a folder; a single file is streamed as its folder
    filtered to that file name.
    """
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return reader.option("pathGlobFilter", hpath.getName()).parquet(hpath.getParent().toString())
    return reader.parquet(path)


def topic_stream(spark: SparkSession, source: str | DataFrame, max_files_per_trigger: int | None = None) -> DataFrame:
    """The stream of a job: a streaming DataFrame as it is (such as a Kafka topic), or the files under a path."""
    return source if isinstance(source, DataFrame) else file_topic_stream(spark, source, max_files_per_trigger)


def supervise(queries: list[StreamingQuery]) -> None:
    """Wait until all queries have ended. When one fails, stop the others and raise its error."""
    try:
        while running := [query for query in queries if query.isActive]:
            if any(query.exception() for query in queries):
                break
            running[0].awaitTermination(1)
        for query in queries:
            if not query.isActive:
                query.awaitTermination()  # raises the error that ended it
    finally:
        for query in queries:
            query.stop()


def kafka_topic_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                       max_offsets_per_trigger: int | None = None, starting_offsets: str = "earliest") -> DataFrame:
    """Stream a Kafka topic (needs the spark-sql-kafka package on the classpath).

    ``startingOffsets`` applies only to the first run; afterwards the checkpoint decides.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets)
              .option("failOnDataLoss", "true"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load().select(
        F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_ts"), F.col("value").cast("string").alias("value"))


def publish_to_topic(lines: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish a table of text lines (column ``value``) as keyless messages of a Kafka topic.

    Used to replay captured logs into a topic; needs the spark-sql-kafka package.
    """
    (lines.select(F.col("value").cast("string").alias("value"))
     .write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers)
     .option("topic", topic)
     .save())
