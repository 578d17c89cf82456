"""Registration stream: all-time counts per platform and 60 s sliding-window counts.

Windows are on event time (the message's own time field), so a message counts in
the windows it belongs to however late it arrives. Windows start on multiples of the slide since the epoch;
a 60 s window sliding every 6 s puts each message in 10 windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lessonlake import sources
from lessonlake.streaming import serving
from lessonlake.streaming.messages import register_events
from lessonlake.streaming.sources import BACKLOG, supervise, topic_stream

TOTALS_SCHEMA = "platform string, num bigint"
WINDOWS_SCHEMA = "window_start timestamp, window_end timestamp, platform string, num bigint"


def platform_totals(events: DataFrame) -> DataFrame:
    return events.groupBy("platform").agg(F.count(F.lit(1)).alias("num"))


def sliding_counts(events: DataFrame, length: str = "60 seconds", slide: str = "6 seconds") -> DataFrame:
    timed = events.where(F.col("event_time").isNotNull())
    counts = timed.groupBy(F.window("event_time", length, slide), "platform").agg(F.count(F.lit(1)).alias("num"))
    return counts.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                         "platform", "num")


def registrations_running_total(spark: SparkSession, root: str) -> DataFrame:
    """All-time registrations per platform over the whole registration topic."""
    return platform_totals(register_events(sources.read_topic(spark, root, "register_topic")))


def registrations_sliding(spark: SparkSession, root: str) -> DataFrame:
    """Registrations per platform in 60-second event-time windows sliding every 6 seconds."""
    return sliding_counts(register_events(sources.read_topic(spark, root, "register_topic")))


def start_register_stream(spark: SparkSession, root: str, source: str | DataFrame | None = None, sink: str | None = None,
                          checkpoint: str | None = None, max_files_per_trigger: int | None = None,
                          lateness: str | None = None, trigger: dict | None = None) -> list[StreamingQuery]:
    """Start the two registration queries; see ``register_stream_job``."""
    source = source if source is not None else sources.table_path(root, "register_topic")
    sink, checkpoint = serving.folders(spark, root, sink, checkpoint)
    events = register_events(topic_stream(spark, source, max_files_per_trigger))
    totals = (platform_totals(events).writeStream.outputMode("update")
              .option("checkpointLocation", f"{checkpoint}/register_platform_num")
              .foreachBatch(lambda df, bid: serving.upsert(df, f"{sink}/register_platform_num", ["platform"], bid, TOTALS_SCHEMA))
              .trigger(**(trigger or BACKLOG)).start())
    timed = events.withWatermark("event_time", lateness) if lateness else events
    windows = (sliding_counts(timed).writeStream.outputMode("update")
               .option("checkpointLocation", f"{checkpoint}/register_window_num")
               .foreachBatch(lambda df, bid: serving.upsert(df, f"{sink}/register_window_num",
                                                            ["window_start", "window_end", "platform"], bid, WINDOWS_SCHEMA))
               .trigger(**(trigger or BACKLOG)).start())
    return [totals, windows]


def register_stream_job(spark: SparkSession, root: str, sink: str | None = None, **options) -> DataFrame:
    """Run the registration stream over everything available, then return the all-time totals.

    Two checkpointed queries share the source: platform totals (upserted into
    ``register_platform_num``) and sliding-window counts (upserted into
    ``register_window_num``). By default a message counts however late it arrives, at
    the price of keeping every window as state; ``lateness`` (such as "30 days") drops
    windows older than that, and with them messages that come later. Rerunning after
    a stop resumes from the checkpoints: no message is lost or counted twice.

    ``source`` is a folder of captured messages or a streaming DataFrame with the same columns.
    With a ``trigger`` such as ``{"processingTime": "3 seconds"}`` the job runs until it is stopped.
    When one query fails, the other is stopped and the job ends with the error.
    """
    supervise(start_register_stream(spark, root, sink=sink, **options))
    sink, _ = serving.folders(spark, root, sink)
    return serving.read_current(spark, f"{sink}/register_platform_num", TOTALS_SCHEMA, ["platform"])
