from decimal import Decimal

import pytest
from lessonlake.plans import members

QUERIES = ["member_wide", "member_pay_daily_delta", "member_pay_history", "members_by_regurl", "members_by_site",
           "members_by_source", "members_by_ad", "members_by_level", "members_by_vip", "top3_payers_by_level"]


def test_member_wide_one_row_per_member(spark, sf_mid):
    wide = members.member_wide(spark, sf_mid)
    assert len(wide.columns) == 41
    assert wide.count() == wide.select("uid", "dn").distinct().count()


def _deltas(spark, rows):
    return spark.createDataFrame(rows, "uid bigint, dn string, start_time string, paymoney decimal(20,4), vip_level string")


def test_broadcast_only_under_limits(spark):
    from lessonlake.operators.joins import broadcast_all_if_small, broadcast_if_bounded, broadcast_if_small
    small = spark.range(10).withColumnRenamed("id", "k")
    big = spark.range(1000).withColumnRenamed("id", "k")
    facts = spark.range(100).withColumnRenamed("id", "k")

    def broadcasts(df):
        return "BroadcastHashJoin" in facts.join(df, "k")._jdf.queryExecution().optimizedPlan().toString() or \
            "broadcast" in facts.join(df, "k")._jdf.queryExecution().optimizedPlan().toString().lower()

    assert broadcasts(broadcast_if_small(small, max_rows=100))
    assert not broadcasts(broadcast_if_small(big, max_rows=100))
    assert not broadcasts(broadcast_if_bounded(small, rows_bound=10**9, bytes_bound=1))
    both = broadcast_all_if_small({"small": small, "big": big}, max_rows=100)
    assert broadcasts(both["small"]) and not broadcasts(both["big"])
