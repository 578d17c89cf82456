"""Raw JSON-line logs -> typed detail tables.

One operator, driven by the specs in ``specs.py``, serves all 26 loads:
``read text -> keep lines that are one JSON object -> one strict from_json ->
typed select``. It is map-only: no shuffle, every line decoded once, and the
parse requests only the keys its table needs. Table-specific steps (masking
personal data, decoding the registration source) are column expressions added
to the same projection.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column as SparkColumn
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lessonlake import sources
from lessonlake.functions import json_lines as J
from lessonlake.functions.codes import regsource_name
from lessonlake.functions.masking import mask_name, mask_password, mask_phone
from lessonlake.plans.specs import SPECS, Column, TableSpec

_KIND = {
    "text": lambda c: c,
    "int": J.int_key,
    "score": J.score,
    "score0": J.score_or_zero,
    "money": J.money,
    "time": J.utc_time,
}


def raw_lines(spark: SparkSession, root: str, spec: TableSpec, files: list[str] | None = None) -> DataFrame:
    """The raw lines feeding a detail table, of some of the log's ``files`` when given."""
    if spec.from_dump:
        return sources.read_dump(spark, root, spec.source, files)
    return sources.read_log(spark, root, spec.source, files)


def parse_lines(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Typed rows of ``spec`` from a DataFrame with a text column ``value``.

    Lines that are not exactly one JSON object are dropped; every other line
    gives one row, repeats included. The strict parse sits in a generator
    (``inline`` of a one-element array) so that later filters on parsed values
    stay above it: Catalyst cannot copy the parse into each pushed predicate,
    and every line is decoded exactly once.
    """
    return parse_objects(lines, spec).select(*_expressions(spec)[2])


def parse_objects(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """The lines that are one JSON object, as a struct ``j`` with the text of each key of ``spec``."""
    check, parse, _ = _expressions(spec)
    parsed = lines.where(check).select(parse)
    return parsed.where(J.single_object(F.col("arr"))).select(F.col("arr").getItem(0).alias("j"))


def key_text(column: Column) -> SparkColumn:
    """The text of a column in the struct of ``parse_objects``: that of its first key present."""
    texts = [F.col(f"j.{k}") for k in column.json_keys]
    return texts[0] if len(texts) == 1 else F.coalesce(*texts)


def typed(text: SparkColumn, kind: str) -> SparkColumn:
    """``text`` read as a column kind of the specs."""
    return _KIND[kind](text)


@lru_cache(maxsize=None)
def _expressions(spec: TableSpec) -> tuple[SparkColumn, SparkColumn, tuple[SparkColumn, ...]]:
    """(line pre-check, parse generator, typed columns) of a spec, built once per process.

    Column expressions are unresolved trees, reusable across DataFrames; building
    them once saves many driver round trips per query.
    """
    keys = [k for col in spec.columns for k in col.json_keys]
    check = J.ends_after_one_value(F.col("value"))
    parse = F.inline(F.array(F.struct(J.parse_wrapped(F.col("value"), keys).alias("arr"))))
    return check, parse, tuple(_typed_columns(spec))


def _typed_columns(spec: TableSpec) -> list[SparkColumn]:
    out = []
    for col in spec.columns:
        text = key_text(col)
        out.append(typed(text, col.kind).alias(col.name))
        if col.name == "regsource" and "regsourcename" in spec.derived:
            out.append(regsource_name(text).alias("regsourcename"))
    return out


def detail(spark: SparkSession, root, key: str, files: list[str] | None = None) -> DataFrame:
    """The detail table ``key`` (a SPECS key).

    ``root`` is either the folder of raw tables (the logs are parsed on the fly)
    or a warehouse object with a ``detail(key)`` method that serves written tables.
    """
    if hasattr(root, "detail"):
        return root.detail(key)
    spec = SPECS[key]
    df = parse_lines(raw_lines(spark, root, spec, files), spec)
    if key == "member":
        df = mask_member(df)
    return df


# Member columns masked before anything is stored, and how.
DEFAULT_MEMBER_MASKS = {"fullname": mask_name, "password": mask_password, "phone": mask_phone}


def mask_member(df: DataFrame, masks: dict | None = None) -> DataFrame:
    """Replace each column named in ``masks`` by its masked form (default: name, password, phone)."""
    masks = DEFAULT_MEMBER_MASKS if masks is None else masks
    return df.withColumns({column: mask(F.col(column)) for column, mask in masks.items()})


def day_of(df: DataFrame, dt: str) -> DataFrame:
    """Rows of one business day."""
    return df.where(F.col("dt") == F.lit(dt))


# Queries: one per detail table -----------------------------------------------------------

def ingest_member(spark: SparkSession, root: str) -> DataFrame:
    """Member profiles with name, password and phone masked."""
    return detail(spark, root, "member")


def ingest_member_regtype(spark: SparkSession, root: str) -> DataFrame:
    """Registrations with the decoded registration source name."""
    return detail(spark, root, "member_regtype")


def ingest_pcentermempaymoney(spark: SparkSession, root: str) -> DataFrame:
    """Member payments; money stays text."""
    return detail(spark, root, "pcentermempaymoney")


def ingest_vip_level(spark: SparkSession, root: str) -> DataFrame:
    """VIP level dimension per tenant."""
    return detail(spark, root, "vip_level")


def ingest_base_website(spark: SparkSession, root: str) -> DataFrame:
    """Member website dimension per tenant."""
    return detail(spark, root, "base_website")


def ingest_base_ad(spark: SparkSession, root: str) -> DataFrame:
    """Advertisement dimension per tenant."""
    return detail(spark, root, "base_ad")


def ingest_qz_member_paper_question(spark: SparkSession, root: str) -> DataFrame:
    """Answer fact: one row per answered question, scores rounded to one decimal."""
    return detail(spark, root, "qz_member_paper_question")


def ingest_qz_paper(spark: SparkSession, root: str) -> DataFrame:
    """Exam papers, per day and tenant."""
    return detail(spark, root, "qz_paper")


def ingest_qz_point(spark: SparkSession, root: str) -> DataFrame:
    """Knowledge points, per day and tenant."""
    return detail(spark, root, "qz_point")


def ingest_qz_center(spark: SparkSession, root: str) -> DataFrame:
    """Exam centers, per day and tenant."""
    return detail(spark, root, "qz_center")


def ingest_qz_question(spark: SparkSession, root: str) -> DataFrame:
    """Questions, per day and tenant; long texts kept whole."""
    return detail(spark, root, "qz_question")


def ingest_qz_question_type(spark: SparkSession, root: str) -> DataFrame:
    """Question types, per day and tenant."""
    return detail(spark, root, "qz_question_type")


def ingest_qz_point_question(spark: SparkSession, root: str) -> DataFrame:
    """Point-to-question links, per day and tenant."""
    return detail(spark, root, "qz_point_question")


def ingest_qz_site_course(spark: SparkSession, root: str) -> DataFrame:
    """Courses offered by a site, per day and tenant."""
    return detail(spark, root, "qz_site_course")


def ingest_qz_course(spark: SparkSession, root: str) -> DataFrame:
    """Quiz courses, per day and tenant."""
    return detail(spark, root, "qz_course")


def ingest_qz_course_edusubject(spark: SparkSession, root: str) -> DataFrame:
    """Course-to-subject links, per day and tenant."""
    return detail(spark, root, "qz_course_edusubject")


def ingest_qz_website(spark: SparkSession, root: str) -> DataFrame:
    """Quiz websites, per day and tenant."""
    return detail(spark, root, "qz_website")


def ingest_qz_major(spark: SparkSession, root: str) -> DataFrame:
    """Majors, per day and tenant."""
    return detail(spark, root, "qz_major")


def ingest_qz_business(spark: SparkSession, root: str) -> DataFrame:
    """Business lines, per day and tenant."""
    return detail(spark, root, "qz_business")


def ingest_qz_paper_view(spark: SparkSession, root: str) -> DataFrame:
    """Published paper views, per day and tenant."""
    return detail(spark, root, "qz_paper_view")


def ingest_qz_center_paper(spark: SparkSession, root: str) -> DataFrame:
    """Center-to-paper-view links, per day and tenant."""
    return detail(spark, root, "qz_center_paper")


def ingest_qz_chapter_list(spark: SparkSession, root: str) -> DataFrame:
    """Chapter lists, per day and tenant."""
    return detail(spark, root, "qz_chapter_list")


def ingest_qz_chapter(spark: SparkSession, root: str) -> DataFrame:
    """Chapters, per day and tenant."""
    return detail(spark, root, "qz_chapter")


def ingest_sale_course(spark: SparkSession, root: str) -> DataFrame:
    """Sellable course catalogue with typed ids and money."""
    return detail(spark, root, "sale_course")


def ingest_course_shopping_cart(spark: SparkSession, root: str) -> DataFrame:
    """Cart lines with typed money and UTC timestamps."""
    return detail(spark, root, "course_shopping_cart")


def ingest_course_pay(spark: SparkSession, root: str) -> DataFrame:
    """Order payments with typed money and UTC timestamps."""
    return detail(spark, root, "course_pay")
