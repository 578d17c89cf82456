"""The three topic streams as one lasting service, with a ledger of what has been processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lessonlake import sources
from lessonlake.streaming import serving
from lessonlake.streaming.pages import start_page_stream
from lessonlake.streaming.quiz import start_quiz_mastery_stream
from lessonlake.streaming.registrations import start_register_stream
from lessonlake.streaming.sources import BACKLOG, kafka_topic_stream, supervise, topic_stream

STREAMS = {"register_topic": start_register_stream, "qz_log_topic": start_quiz_mastery_stream, "page_topic": start_page_stream}
SERVICE = {"processingTime": "3 seconds"}
LEDGER_SCHEMA = "topic string, kafka_partition int, until_offset bigint, messages bigint"
LEDGER_KEYS = ["topic", "kafka_partition"]


def _start_ledger(spark: SparkSession, topic: str, source: str | DataFrame, sink: str, checkpoint: str,
                  max_files_per_trigger: int | None, trigger: dict) -> StreamingQuery:
    """Count the messages of each partition of a topic, whatever they hold."""
    progress = topic_stream(spark, source, max_files_per_trigger).groupBy("kafka_partition").agg(
        (F.max("kafka_offset") + 1).alias("until_offset"), F.count(F.lit(1)).alias("messages"))
    rows = progress.select(F.lit(topic).alias("topic"), "kafka_partition", "until_offset", "messages")
    return (rows.writeStream.outputMode("update").option("checkpointLocation", f"{checkpoint}/progress-{topic}")
            .foreachBatch(lambda df, bid: serving.upsert(df, f"{sink}/topic_progress/{topic}", LEDGER_KEYS, bid, LEDGER_SCHEMA))
            .trigger(**trigger).start())


def topic_streams_job(spark: SparkSession, root: str, brokers: str | None = None, lasting: bool = False,
                      sink: str | None = None, checkpoint: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the registration, quiz and page streams together; return how far each topic partition is processed.

    Topics are read from ``brokers`` (``host:port,...``), or from the captured topic tables under
    ``root``. A stream starts at the offsets its checkpoint holds, else at the earliest message,
    and a message counts once however often the job is stopped and started.

    By default the job ends once everything available is processed. A ``lasting`` job takes a
    batch every 3 seconds until it is stopped. When any query fails, all others are stopped and
    the job ends with the error; a restart goes on where each query was.

    The ledger has a row per topic and partition: the next offset to read and the messages so
    far. In a lasting job it may be a batch ahead of the other queries of its topic.
    """
    sink, checkpoint = serving.folders(spark, root, sink, checkpoint)
    trigger, queries = SERVICE if lasting else BACKLOG, []
    try:
        for topic, start in STREAMS.items():
            source = kafka_topic_stream(spark, brokers, topic) if brokers else sources.table_path(root, topic)
            queries += start(spark, root, source=source, sink=sink, checkpoint=checkpoint,
                             max_files_per_trigger=max_files_per_trigger, trigger=trigger)
            queries.append(_start_ledger(spark, topic, source, sink, checkpoint, max_files_per_trigger, trigger))
    except Exception:
        for query in queries:
            query.stop()
        raise
    supervise(queries)
    return topic_progress(spark, root, sink)


def topic_progress(spark: SparkSession, root: str, sink: str | None = None) -> DataFrame:
    """Next offset to read and messages processed per topic and partition; also while the service runs."""
    sink, _ = serving.folders(spark, root, sink)
    first, *others = [serving.read_current(spark, f"{sink}/topic_progress/{topic}", LEDGER_SCHEMA, LEDGER_KEYS) for topic in STREAMS]
    for other in others:
        first = first.unionByName(other)
    return first
