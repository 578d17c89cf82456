"""A stored warehouse follows its raw logs: new files, files that change, tenants and days that leave."""

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from lessonlake.plans import ingest, members, warehouse
from lessonlake.plans.specs import SPECS
from lessonlake.plans.warehouse import Warehouse

from .compare import spark_rows


@pytest.fixture
def raw(sf_small, tmp_path):
    """Raw tables as folders, each log cut into one file per group of days."""
    def split(name, *groups):
        rows = pq.read_table(os.path.join(sf_small, f"{name}.parquet"))
        os.makedirs(tmp_path / "raw" / f"{name}.parquet", exist_ok=True)
        for group, days in groups or [("all", None)]:
            some = rows if days is None else rows.filter(pc.match_substring_regex(rows["value"], days))
            pq.write_table(some, tmp_path / "raw" / f"{name}.parquet" / f"{group}.parquet")
        return str(tmp_path / "raw")
    return split


def rows_without(spark, root, name, text):
    """The log as one file, without the lines that contain ``text``."""
    table = pq.read_table(os.path.join(root, f"{name}.parquet"))
    for file in os.listdir(os.path.join(root, f"{name}.parquet")):
        os.remove(os.path.join(root, f"{name}.parquet", file))
    pq.write_table(table.filter(pc.invert(pc.match_substring(table["value"], text))),
                   os.path.join(root, f"{name}.parquet", "rewritten.parquet"))


def test_only_new_files_are_parsed(spark, raw, monkeypatch):
    root = raw("course_cart_log", ("old", "2023060"))
    wh, parsed = Warehouse(spark, root), []
    original = ingest.detail
    monkeypatch.setattr(ingest, "detail", lambda spark, root, key, files=None: parsed.append(files) or original(spark, root, key, files))
    wh.ensure(["course_shopping_cart"])
    first_day = wh.state(["course_shopping_cart"], "20230605", "20230605")
    raw("course_cart_log", ("new", "2023061"))
    wh.ensure(["course_shopping_cart"])
    wh.ensure(["course_shopping_cart"])
    assert [[os.path.basename(f) for f in files] for files in parsed] == [["old.parquet"], ["new.parquet"]]
    assert spark_rows(wh.detail("course_shopping_cart")) == spark_rows(original(spark, root, "course_shopping_cart"))
    assert wh.state(["course_shopping_cart"], "20230605", "20230605") == first_day
    # The same rows in another file: parsed again, but no day has changed.
    rows_without(spark, root, "course_cart_log", "no such text")
    wh.ensure(["course_shopping_cart"])
    assert len(parsed) == 3 and wh.state(["course_shopping_cart"], "20230605", "20230605") == first_day


def test_late_payments_reach_the_stored_history(spark, raw):
    for name in ("member_log", "member_regtype_log", "dim_log"):
        root = raw(name)
    raw("member_paymoney_log", ("some", "202306(0[6-9]|1)"))
    for dt in ("20230605", "20230606"):
        warehouse.member_wide_daily(spark, root, dt)
    before = warehouse.payment_history(Warehouse(spark, root), "20230606").count()
    raw("member_paymoney_log", ("late", "20230605"))
    warehouse.member_wide_daily(spark, root, "20230607")
    history = warehouse.payment_history(Warehouse(spark, root), "20230607")
    expected = members.member_pay_history(spark, root).where("start_time <= '2023-06-07'").withColumn(
        "end_time", F.when(F.col("end_time") > "2023-06-07", "9999-12-31").otherwise(F.col("end_time")))
    assert history.count() > before and spark_rows(history) == spark_rows(expected.select(*history.columns))


def test_an_empty_day_keeps_its_text(spark, raw, tmp_path):
    root = raw("course_cart_log")
    # Made-up cart lines with an empty day, one with a slash, and none.
    lines = [('{"orderid": "1", "dt": "", "dn": "webA"}',), ('{"orderid": "2", "dt": "2023/06", "dn": ""}',), ('{"orderid": "3"}',)]
    spark.createDataFrame(lines, "value string").coalesce(1).write.mode("append").parquet(f"{root}/course_cart_log.parquet")
    wh = Warehouse(spark, root)
    wh.ensure(["course_shopping_cart"])
    stored = {(r.orderid, r.dt, r.dn) for r in wh.detail("course_shopping_cart").collect() if r.orderid in ("1", "2", "3")}
    assert {("1", "", "webA"), ("2", "2023/06", ""), ("3", None, None)} <= stored
    day = wh.detail("course_shopping_cart")
    for dt in ("", "2023/06"):
        assert wh.write_day(day, "some_table", dt).count() == 1
