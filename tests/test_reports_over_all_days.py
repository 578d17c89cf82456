"""Settlement, retention, unmatched answers and unreadable fields, worked out by hand on made-up log lines."""

import json
import os
from decimal import Decimal

import pytest

from lessonlake.plans import learners, quarantine
from lessonlake.plans.specs import LINE_LOGS


@pytest.fixture
def raw(spark, tmp_path):
    """Write raw logs from lists of dicts or text lines; logs that are not given are empty."""
    def write(dumps=(), **logs):
        for name in LINE_LOGS:
            lines = [(x if isinstance(x, str) else json.dumps(x),) for x in logs.get(name, [])]
            spark.createDataFrame(lines, "value string").coalesce(1).write.parquet(str(tmp_path / f"{name}.parquet"))
        spark.createDataFrame([(log, json.dumps(x)) for log, x in dumps], "log string, value string").coalesce(1).write.parquet(
            str(tmp_path / "dim_log.parquet"))
        return str(tmp_path)
    return write


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_learner_retention(spark, raw):
    def registration(uid, dt, dn="webA"):
        return {"uid": uid, "dt": dt, "dn": dn}

    def answer(uid, dt, dn="webA"):
        return {"userid": uid, "dt": dt, "dn": dn, "questionid": 1}

    root = raw(member_regtype_log=[registration(1, "20230630"), registration(1, "20230629"), registration(2, "20230629"),
                                   registration(3, "20230629"), registration(0, "20230629"), registration(4, "20230631"),
                                   registration(1, "20230701", "webB"), registration(5, None)],
               quiz_answer_log=[answer(1, "20230629"), answer(1, "20230629"), answer(1, "20230701"), answer(2, "20230701"),
                                answer(2, "20230628"), answer(0, "20230629"), answer(4, "20230701"), answer(1, "2023071"), answer(9, "20230701")])
    assert rows(learners.learner_retention(spark, root)) == [
        ("20230629", 0, 3, 1, 1 / 3, "webA"), ("20230629", 2, 3, 2, 2 / 3, "webA")]


def test_field_quarantine(spark, raw):
    root = raw(member_log=[{"uid": "n/a", "ad_id": "12", "dt": "20230605"}, {"uid": "n/a", "ad_id": None, "dt": "20230631"},
                           {"uid": " 5", "dt": "2023-06-05"}, {"uid": 5, "dt": None}, '{"uid": "cut'],
               member_paymoney_log=[{"uid": 1, "paymoney": "12.5"}, {"uid": 1, "paymoney": "free"}, {"uid": 2.5}],
               quiz_answer_log=[{"score": "A+", "dt": ""}, {"score": "60.55"}],
               dumps=[("QzPoint.log", {"pointid": "p1", "score": "no", "dt": "20230605"}), ("baseadlog.log", {"adid": "x", "dt": "never"})])
    assert rows(quarantine.field_quarantine(spark, root)) == sorted([
        ("member_log", "uid", "n/a", 2), ("member_log", "uid", " 5", 1), ("member_log", "dt", "20230631", 1),
        ("member_log", "dt", "2023-06-05", 1), ("member_paymoney_log", "paymoney", "free", 1), ("member_paymoney_log", "uid", "2.5", 1),
        ("quiz_answer_log", "score", "A+", 1), ("quiz_answer_log", "dt", "", 1), ("QzPoint.log", "pointid", "p1", 1),
        ("QzPoint.log", "score", "no", 1), ("baseadlog.log", "adid", "x", 1)], key=repr)
