"""Decoding of topic messages (tab-separated or JSON) into typed event rows.

Each function takes a DataFrame with the topic columns (kafka_partition,
kafka_offset, kafka_ts, value) -- a batch table or a streaming source -- and
returns typed rows, so the same code serves batch recomputation and streams.
Rejected messages are described by ``*_reject_reason`` so they can be
quarantined instead of silently vanishing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lessonlake.functions import json_lines as J
from lessonlake.functions.codes import platform_name

_INTEGER = r"^-?[0-9]+\z"
PAGE_KEYS = ["uid", "app_id", "device_id", "ip", "last_page_id", "page_id", "next_page_id"]


def tab_fields(value: Column) -> Column:
    """Tab-separated fields after removing trailing tabs (trailing empty fields do not count)."""
    return F.split(F.regexp_replace(value, r"\t+\z", ""), "\t")


# Registrations: uid <TAB> platform code <TAB> event time -----------------------------------

def register_reject_reason(value: Column) -> Column:
    return F.when(value.isNull() | (F.size(tab_fields(value)) != 3), F.lit("field_count"))


def register_events(topic: DataFrame) -> DataFrame:
    """Valid registrations: platform name and event time (NULL when the time text does not parse)."""
    fields = tab_fields(F.col("value"))
    valid = topic.where(register_reject_reason(F.col("value")).isNull())
    return valid.select(
        "kafka_partition", "kafka_offset", "kafka_ts",
        platform_name(fields.getItem(1)).alias("platform"),
        J.utc_time(fields.getItem(2)).alias("event_time"))


# Quiz answers: uid, courseid, pointid, questionid, istrue, event time -----------------------

def quiz_reject_reason(value: Column) -> Column:
    fields = tab_fields(value)
    numbers_ok = F.lit(True)
    for i in range(4):
        numbers_ok = numbers_ok & F.coalesce(fields.getItem(i).rlike(_INTEGER) & fields.getItem(i).try_cast("bigint").isNotNull(),
                                             F.lit(False))
    return (F.when(value.isNull() | (F.size(fields) != 6), F.lit("field_count"))
            .when(~numbers_ok, F.lit("bad_number")))


def quiz_events(topic: DataFrame) -> DataFrame:
    """Valid quiz answers; redelivered messages are kept (each delivery counts)."""
    fields = tab_fields(F.col("value"))
    valid = topic.where(quiz_reject_reason(F.col("value")).isNull())
    return valid.select(
        "kafka_partition", "kafka_offset", "kafka_ts",
        fields.getItem(0).cast("bigint").alias("userid"),
        fields.getItem(1).cast("bigint").alias("courseid"),
        fields.getItem(2).cast("bigint").alias("pointid"),
        fields.getItem(3).cast("bigint").alias("questionid"),
        fields.getItem(4).alias("istrue"),
        fields.getItem(5).alias("event_time"))


# Page views: JSON with uid, app_id, device_id, ip, last_page_id, page_id, next_page_id ------

def page_messages(topic: DataFrame) -> DataFrame:
    """Messages whose value is one JSON object, with every page key as text ('' when absent).

    ``ip_text`` keeps the raw ip (NULL when absent); ``page_number`` is page_id as
    an integer, NULL when it is not one.
    """
    candidates = topic.where(J.ends_after_one_value(F.col("value")))
    parsed = candidates.select("kafka_partition", "kafka_offset", "kafka_ts",
                               F.inline(F.array(F.struct(J.parse_wrapped(F.col("value"), PAGE_KEYS).alias("arr")))))
    good = parsed.where(J.single_object(F.col("arr"))).select(
        "kafka_partition", "kafka_offset", "kafka_ts", F.get("arr", F.lit(0)).alias("j"))
    page = F.col("j.page_id")
    return good.select(
        "kafka_partition", "kafka_offset", "kafka_ts",
        *[F.coalesce(F.col(f"j.{k}"), F.lit("")).alias(k) for k in PAGE_KEYS],
        F.col("j.ip").alias("ip_text"),
        F.when(page.rlike(_INTEGER), page.try_cast("bigint")).alias("page_number"))


def page_reject_reason(topic: DataFrame) -> DataFrame:
    """Rejected page messages with their reason: 'bad_json' or 'bad_page_id'."""
    parsed = topic.select("kafka_partition", "kafka_offset", "value",
                          J.parse_wrapped(F.col("value"), ["page_id"]).alias("arr"))
    page = F.get("arr", F.lit(0)).getField("page_id")
    reason = (F.when(~J.is_one_object(F.col("value"), F.col("arr")), F.lit("bad_json"))
              .when(~F.coalesce(page.rlike(_INTEGER) & page.try_cast("bigint").isNotNull(), F.lit(False)),
                    F.lit("bad_page_id")))
    return parsed.select("kafka_partition", "kafka_offset", "value", reason.alias("reason")).where(F.col("reason").isNotNull())
