import pytest
from pyspark.sql import functions as F

from lessonlake.plans import members, warehouse
from lessonlake.plans.warehouse import Warehouse

from .compare import  spark_rows


def test_reports_written_for_the_day(spark, sf_small):
    warehouse.member_reports_daily(spark, sf_small)
    wh = Warehouse(spark, sf_small)
    for column, table in warehouse.REPORT_DIMENSIONS.items():
        got = spark.read.parquet(wh.table_path(table))
        want = getattr(members, {"appregurl": "members_by_regurl", "sitename": "members_by_site",
                                 "regsourcename": "members_by_source", "adname": "members_by_ad",
                                 "memberlevel": "members_by_level", "vip_level": "members_by_vip"}[column])(spark, sf_small)
        assert got.count() == want.count()


def test_daily_history_versions_match_backfill(spark, sf_small):
    wh = Warehouse(spark, sf_small)
    wh.ensure(warehouse.MEMBER_TABLES)
    days = sorted(r.dt for r in wh.detail("pcentermempaymoney").select("dt").distinct().collect() if r.dt)
    for day in days + [days[2]]:  # one day applied again out of order
        warehouse.apply_payment_day(wh, day)
    latest = warehouse.apply_payment_day(wh, days[-1])
    assert spark_rows(latest) == spark_rows(members.member_pay_history(spark, sf_small))


def test_day_reads_prune_partitions(spark, sf_small):
    wh = Warehouse(spark, sf_small)
    wh.ensure(["qz_member_paper_question"])
    plan = wh.detail("qz_member_paper_question").where(F.col("dt") == "20230606")._jdf.queryExecution() \
        .executedPlan().toString()
    assert "PartitionFilters: [isnotnull(dt" in plan
