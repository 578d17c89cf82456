"""Days that arrive late, reruns with fewer tenants, exact rounding, blank messages."""

import os
import uuid
from decimal import Decimal

import pyarrow.compute as pc
import pyarrow.parquet as pq
from lessonlake.operators.writes import overwrite_day, overwrite_partitions, with_keys
from lessonlake.plans import members, warehouse
from lessonlake.streaming.messages import page_reject_reason

from .compare import spark_rows


def test_a_rerun_day_loses_tenants_without_rows(spark, tmp_path):
    path, schema = str(tmp_path / "table"), "n int, dt string, dn string"

    def stored():
        return sorted(tuple(r) for r in spark.read.schema(schema).parquet(path).collect())

    overwrite_day(spark.createDataFrame([(1, "20230601", "a"), (2, "20230601", "b")], schema), path, "20230601")
    overwrite_day(spark.createDataFrame([(3, "20230602", "a")], schema), path, "20230602")
    overwrite_day(spark.createDataFrame([(4, "20230601", "a")], schema), path, "20230601")
    assert stored() == [(3, "20230602", "a"), (4, "20230601", "a")]
    overwrite_day(spark.createDataFrame([], schema), path, "20230601")
    assert stored() == [(3, "20230602", "a")]


def test_blank_page_messages_are_bad_json(spark):
    topic = spark.createDataFrame([(0, 1, ""), (0, 2, " "), (0, 3, None), (0, 4, '{"page_id": "1"}')],
                                  "kafka_partition int, kafka_offset bigint, value string")
    assert {r.kafka_offset: r.reason for r in page_reject_reason(topic).collect()} == {1: "bad_json", 2: "bad_json", 3: "bad_json"}


def test_payment_days_applied_in_any_order(spark, sf_small, tmp_path):
    wh = warehouse.Warehouse(spark, sf_small, str(tmp_path / "warehouse"))
    days = sorted(r.dt for r in wh.detail("pcentermempaymoney").select("dt").distinct().collect() if r.dt)
    for dt in (days[-1], days[0]):
        warehouse.apply_payment_day(wh, dt)
    history = warehouse.payment_history(wh, days[-1])
    assert spark_rows(history) == spark_rows(members.member_pay_history(spark, sf_small).select(*history.columns))


def test_tenants_keep_their_exact_text(spark, tmp_path):
    schema, rows = "n int, dt string, dn string", [(1, "20230601", ""), (2, "20230601", None), (3, "20230601", "="), (4, "20230601", "a=")]
    for write in (lambda df, path: overwrite_day(df, path, "20230601"), lambda df, path: overwrite_partitions(df, path, ["dt", "dn"])):
        path = str(tmp_path / uuid.uuid4().hex)
        write(spark.createDataFrame(rows, schema), path)
        assert sorted(tuple(r) for r in with_keys(spark.read.schema(schema).parquet(path)).collect()) == rows


def test_dump_bound_covers_one_day(spark, tmp_path):
    # Made-up dump lines: thirty days of the same two questions, one of them with its day spelt as an escape.
    lines = [("QzQuestion.log", f'{{"questionid": {q}, "dt": "202306{day:02}"}}') for day in range(1, 31) for q in (1, 2)]
    spark.createDataFrame([*lines, ("QzQuestion.log", '{"dt": "\\u003220230601"}')], "log string, value string").write.parquet(
        str(tmp_path / "dim_log.parquet"))
    assert members.dump_bound(spark, str(tmp_path), "QzQuestion.log", dt="20230605")[0] == 3
    assert members.dump_bound(spark, str(tmp_path), "QzQuestion.log")[0] == 61
    assert members.dump_bound(spark, str(tmp_path), "QzPaper.log") == members.UNKNOWN_SIZE
