"""Study sessions: each learner's answers, cut where half an hour or more passes without one.

Answers may arrive late by any time and can join two sessions into one, so sessions live in a
serving table instead of expiring stream state. A batch is first reduced to one row per learner
and half hour of the clock: answers within one always belong together, so even a learner with
very many answers gives few rows. These are merged with the stored sessions of the same learners.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lessonlake import sources
from lessonlake.functions import json_lines as J
from lessonlake.streaming import serving
from lessonlake.streaming.messages import quiz_events
from lessonlake.streaming.sources import BACKLOG, supervise, topic_stream

PAUSE = 30 * 60  # seconds without an answer that end a session
KEYS = ["userid", "session_start"]
SCHEMA = ("userid bigint, session_start timestamp, session_end timestamp, answers bigint, right_answers bigint, "
          "questionids array<bigint>")


def session_parts(events: DataFrame) -> DataFrame:
    """Answers per learner and half hour of the clock, as short sessions; those without a readable time are dropped."""
    timed = events.withColumn("time", J.utc_time(F.col("event_time"))).where("time is not null")
    return timed.groupBy("userid", F.floor(F.unix_seconds("time") / PAUSE).alias("part")).agg(
        F.min("time").alias("session_start"), F.max("time").alias("session_end"), F.count(F.lit(1)).alias("answers"),
        F.count_if(F.col("istrue") == "1").alias("right_answers"), F.collect_set("questionid").alias("questionids")).drop("part")


def merge_sessions(stored: DataFrame, parts: DataFrame) -> DataFrame:
    """New state of the sessions of all learners in ``parts``.

    A stored session that now belongs to an earlier one comes back with 0 answers.
    """
    touched = stored.join(parts.select("userid").distinct(), "userid", "left_semi")
    rows = touched.withColumn("stored", F.lit(True)).unionByName(parts.withColumn("stored", F.lit(False)))
    by_time = Window.partitionBy("userid").orderBy("session_start", "session_end", "stored")
    last = F.max("session_end").over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.unix_seconds("session_start") - F.unix_seconds(last) >= PAUSE, F.lit(True))
    numbered = rows.withColumn("apart", apart.cast("int")).withColumn("number", F.sum("apart").over(by_time))
    merged = numbered.groupBy("userid", "number").agg(
        F.min("session_start").alias("start"), F.max("session_end").alias("session_end"), F.sum("answers").alias("answers"),
        F.sum("right_answers").alias("right_answers"), F.array_distinct(F.flatten(F.collect_list("questionids"))).alias("questionids"),
        F.collect_set(F.when(F.col("stored"), F.col("session_start"))).alias("before"))
    starts = F.explode(F.array_union(F.array("start"), "before"))
    stays = F.col("session_start") == F.col("start")
    return merged.withColumn("session_start", starts).select(
        "userid", "session_start", "session_end", F.when(stays, F.col("answers")).otherwise(0).alias("answers"),
        F.when(stays, F.col("right_answers")).otherwise(0).alias("right_answers"),
        F.when(stays, F.col("questionids")).otherwise(F.array().cast("array<bigint>")).alias("questionids"))


def start_study_session_stream(spark: SparkSession, root: str, source: str | DataFrame | None = None, sink: str | None = None,
                               checkpoint: str | None = None, max_files_per_trigger: int | None = None,
                               trigger: dict | None = None) -> list[StreamingQuery]:
    """Start the session query; see ``study_session_stream_job``."""
    source = source if source is not None else sources.table_path(root, "qz_log_topic")
    sink, checkpoint = serving.folders(spark, root, sink, checkpoint)
    table = f"{sink}/study_sessions"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # A replayed batch starts from the same older pieces again, so it counts nothing twice.
        stored = serving.read_current(batch.sparkSession, table, SCHEMA, KEYS, before=batch_id).where("answers > 0")
        serving.upsert(merge_sessions(stored, session_parts(batch)), table, KEYS, batch_id, SCHEMA)

    return [quiz_events(topic_stream(spark, source, max_files_per_trigger)).writeStream
            .option("checkpointLocation", f"{checkpoint}/study_sessions")
            .foreachBatch(write_batch).trigger(**(trigger or BACKLOG)).start()]


def study_session_stream_job(spark: SparkSession, root: str, sink: str | None = None, **options) -> DataFrame:
    """Cut the quiz topic into study sessions up to its newest message; return all sessions.

    Progress is saved: a later run goes on where this one ended. Options are those of the other stream jobs.
    """
    supervise(start_study_session_stream(spark, root, sink=sink, **options))
    sink, _ = serving.folders(spark, root, sink)
    return serving.read_current(spark, f"{sink}/study_sessions", SCHEMA, KEYS).where("answers > 0").select(
        "userid", "session_start", "session_end", "answers", "right_answers", F.size("questionids").cast("bigint").alias("questions"))
