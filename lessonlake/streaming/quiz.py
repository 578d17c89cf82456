"""Quiz stream: per learner, course and knowledge point, the answered questions and mastery.

State per (userid, courseid, pointid): attempts, the set of distinct questions,
right answers (istrue exactly '1'), and the least and greatest event-time text.
Mastery is ``distinct questions / questions_per_point * correct rate`` and may
exceed 1 when a point has more questions than assumed. In the stream the state
lives in Spark's state store (checkpointed), and each micro-batch upserts the
changed keys' absolute values into the two serving tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lessonlake import sources
from lessonlake.streaming import serving
from lessonlake.streaming.messages import quiz_events
from lessonlake.streaming.sources import BACKLOG, supervise, topic_stream

QUESTIONS_PER_POINT = 30
KEYS = ["userid", "courseid", "pointid"]
HISTORY_SCHEMA = "userid bigint, courseid bigint, pointid bigint, questionids string, createtime string, updatetime string"
DETAIL_SCHEMA = ("userid bigint, courseid bigint, pointid bigint, qz_sum bigint, qz_count bigint, qz_istrue bigint, "
                 "correct_rate double, mastery_rate double, createtime string, updatetime string")


def point_state(events: DataFrame) -> DataFrame:
    """Aggregated state per key (valid in batch and in streaming update mode)."""
    return events.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("qz_sum"),
        F.collect_set("questionid").alias("questions"),
        F.count_if(F.col("istrue") == "1").alias("qz_istrue"),
        F.min("event_time").alias("createtime"),
        F.max("event_time").alias("updatetime"))


def history_rows(state: DataFrame) -> DataFrame:
    ids = F.array_join(F.transform(F.sort_array("questions"), lambda q: q.cast("string")), ",")
    return state.select(*KEYS, ids.alias("questionids"), "createtime", "updatetime")


def mastery_rows(state: DataFrame, questions_per_point: int = QUESTIONS_PER_POINT) -> DataFrame:
    correct = F.col("qz_istrue") / F.col("qz_sum")
    return state.select(
        *KEYS, F.col("qz_sum").cast("bigint"), F.size("questions").cast("bigint").alias("qz_count"),
        F.col("qz_istrue").cast("bigint"), correct.alias("correct_rate"),
        (F.size("questions") / F.lit(questions_per_point) * correct).alias("mastery_rate"),
        "createtime", "updatetime")


def quiz_question_history(spark: SparkSession, root: str) -> DataFrame:
    """Per learner, course and point: distinct questions ever answered, ascending, comma-joined."""
    return history_rows(point_state(quiz_events(sources.read_topic(spark, root, "qz_log_topic"))))


def quiz_mastery(spark: SparkSession, root: str, questions_per_point: int = QUESTIONS_PER_POINT) -> DataFrame:
    """Per learner, course and point: attempts, distinct questions, right answers, correct and mastery rates."""
    return mastery_rows(point_state(quiz_events(sources.read_topic(spark, root, "qz_log_topic"))), questions_per_point)


def start_quiz_mastery_stream(spark: SparkSession, root: str, source: str | DataFrame | None = None, sink: str | None = None,
                              checkpoint: str | None = None, max_files_per_trigger: int | None = None,
                              questions_per_point: int = QUESTIONS_PER_POINT, trigger: dict | None = None) -> list[StreamingQuery]:
    """Start the mastery query; see ``quiz_mastery_stream_job``."""
    source = source if source is not None else sources.table_path(root, "qz_log_topic")
    sink, checkpoint = serving.folders(spark, root, sink, checkpoint)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        serving.upsert(history_rows(batch), f"{sink}/qz_point_history", KEYS, batch_id, HISTORY_SCHEMA)
        serving.upsert(mastery_rows(batch, questions_per_point), f"{sink}/qz_point_detail", KEYS, batch_id, DETAIL_SCHEMA)
        batch.unpersist()

    return [point_state(quiz_events(topic_stream(spark, source, max_files_per_trigger))).writeStream.outputMode("update")
            .option("checkpointLocation", f"{checkpoint}/qz_point")
            .foreachBatch(write_batch).trigger(**(trigger or BACKLOG)).start()]


def quiz_mastery_stream_job(spark: SparkSession, root: str, sink: str | None = None, **options) -> DataFrame:
    """Run the quiz stream over everything available; return the final mastery rows.

    Upserts ``qz_point_history`` and ``qz_point_detail`` by key after each batch.

    ``source`` is a folder of captured messages or a streaming DataFrame with the same columns.
    With a ``trigger`` such as ``{"processingTime": "3 seconds"}`` the job runs until it is stopped.
    """
    supervise(start_quiz_mastery_stream(spark, root, sink=sink, **options))
    sink, _ = serving.folders(spark, root, sink)
    return serving.read_current(spark, f"{sink}/qz_point_detail", DETAIL_SCHEMA, KEYS)
