"""Quarantine reports: input the loads and streams reject, kept for inspection.

Nothing is dropped silently: every raw log line that is not one JSON object is
counted per (source, exact line), and every topic message a stream job rejects
is listed with its topic, position and reason.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lessonlake import sources
from lessonlake.functions import json_lines as J
from lessonlake.functions.codes import is_day
from lessonlake.plans import ingest
from lessonlake.plans.specs import LINE_LOGS, SPECS
from lessonlake.streaming.messages import page_reject_reason, quiz_reject_reason, register_reject_reason


def _bad(lines: DataFrame) -> DataFrame:
    parsed = lines.select("source", "value", J.parse_wrapped(F.col("value"), []).alias("arr"))
    return parsed.where(~J.is_one_object(F.col("value"), F.col("arr"))).select("source", "value")


def raw_line_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Per source and exact line: how often a line that is not one JSON object occurs.

    The source is the log's table name, or for dimension dumps the dump file name.
    """
    logs = [sources.read_log(spark, root, name).select(F.lit(name).alias("source"), "value") for name in LINE_LOGS]
    dumps = sources.read_table(spark, root, "dim_log", ["log", "value"]).select(F.col("log").alias("source"), "value")
    lines = reduce(DataFrame.unionByName, logs + [dumps])
    return _bad(lines).groupBy("source", "value").agg(F.count(F.lit(1)).alias("n"))


def stream_record_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every topic message the stream jobs reject, with topic, position and reason."""
    register = sources.read_topic(spark, root, "register_topic").select(
        F.lit("register_topic").alias("topic"), "kafka_partition", "kafka_offset", "value",
        register_reject_reason(F.col("value")).alias("reason"))
    quiz = sources.read_topic(spark, root, "qz_log_topic").select(
        F.lit("qz_log_topic").alias("topic"), "kafka_partition", "kafka_offset", "value",
        quiz_reject_reason(F.col("value")).alias("reason"))
    page = page_reject_reason(sources.read_topic(spark, root, "page_topic")).select(
        F.lit("page_topic").alias("topic"), "kafka_partition", "kafka_offset", "value", "reason")
    rejected = register.unionByName(quiz).where(F.col("reason").isNotNull()).unionByName(page)
    return rejected


# Text columns that later steps read as another kind.
READ_LATER = {("pcentermempaymoney", "paymoney"): "money"}


def field_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Per source, field and exact text: values that a load turns into NULL, and days that don't exist.

    Every log is parsed once. Keys that are absent or null, and values that can be read, do not appear.
    """
    return (reduce(DataFrame.unionByName, [_bad_fields(spark, root, key) for key in SPECS])
            .groupBy("source", "field", "value").agg(F.count(F.lit(1)).alias("n")))


def _bad_fields(spark: SparkSession, root: str, key: str) -> DataFrame:
    spec, checked = SPECS[key], []
    for column in spec.columns:
        kind, text = READ_LATER.get((key, column.name), column.kind), ingest.key_text(column)
        if column.name == "dt":
            checked.append((column.name, text, ~is_day(text)))
        elif kind != "text":
            checked.append((column.name, text, ingest.typed(text, kind).isNull()))
    bad = [F.when(text.isNotNull() & wrong, F.struct(F.lit(name).alias("field"), text.alias("value"))) for name, text, wrong in checked]
    objects = ingest.parse_objects(ingest.raw_lines(spark, root, spec), spec)
    return objects.select(F.explode(F.array_compact(F.array(*bad))).alias("bad")).select(F.lit(spec.source).alias("source"), "bad.*")
