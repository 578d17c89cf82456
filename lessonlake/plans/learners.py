"""Learners across subjects: who stays after registering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lessonlake.functions.codes import is_day
from lessonlake.plans.ingest import detail


def learner_retention(spark: SparkSession, root: str) -> DataFrame:
    """Of the learners who registered on a day, how many answered questions on that day and each day after.

    A learner belongs to the day of the first registration. Rows without a learner, a tenant or an
    existing day are left out. Both logs are reduced to one row per learner (and day) before they meet.
    """
    def known(df: DataFrame, learner: str) -> DataFrame:
        return df.where(is_day(F.col("dt")) & (F.col(learner) != 0) & F.col("dn").isNotNull())

    def date(column: str):
        return F.to_date(column, "yyyyMMdd")

    cohorts = (known(detail(spark, root, "member_regtype"), "uid").groupBy("uid", "dn").agg(F.min("dt").alias("cohort_dt")))
    sizes = cohorts.groupBy("cohort_dt", "dn").agg(F.count(F.lit(1)).alias("cohort_size"))
    active_days = known(detail(spark, root, "qz_member_paper_question"), "userid").select(
        F.col("userid").alias("uid"), "dn", "dt").distinct()
    active = (active_days.join(cohorts, ["uid", "dn"]).where("dt >= cohort_dt")
              .groupBy("cohort_dt", F.datediff(date("dt"), date("cohort_dt")).alias("day_number"), "dn")
              .agg(F.count(F.lit(1)).alias("active")))
    return active.join(sizes, ["cohort_dt", "dn"]).select(
        "cohort_dt", "day_number", "cohort_size", "active", (F.col("active") / F.col("cohort_size")).alias("retention"), "dn")
