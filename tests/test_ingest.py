import pytest
from pyspark.sql import functions as F

from lessonlake.plans import ingest
from lessonlake.plans.specs import SPECS

INGESTS = sorted(SPECS)


def test_only_whole_objects_survive(spark):
    # Made-up lines covering each kind of malformed input.
    lines = ['{"uid":1}', "{}", '[{"uid":1}]', "5", "null", "", '{"uid":1', '{"uid":1}}',
             '{"uid":1} x', '{"uid"=1}', "{'uid':1}", '{"uid":1}]', '{"uid":1},{"uid":2}', '  {"uid":"12"}  ']
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    out = ingest.parse_lines(df, SPECS["pcentermempaymoney"]).select("uid").collect()
    assert sorted(r.uid for r in out) == [0, 1, 12]


def test_typed_values(spark):
    # Made-up answer lines: quoted ids, junk ids, half-up rounding, missing keys.
    lines = ['{"userid":"12","score":2.25,"spendtime":5}', '{"userid":"x","score":"-2.25"}',
             '{"userid":null,"score":101}', '{"score":"abc"}']
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    rows = ingest.parse_lines(df, SPECS["qz_member_paper_question"]).select("userid", "score", "spendtime").collect()
    got = sorted((r.userid is None, r.userid, str(r.score), r.spendtime) for r in rows)
    assert got == sorted([(False, 12, "2.3", 5), (True, None, "-2.3", 0), (False, 0, "101.0", 0), (False, 0, "None", 0)])


def test_member_masks(spark):
    # Made-up member profiles; none of these are real people or numbers.
    lines = ['{"uid":1,"fullname":"Alice","password":"pw","phone":"13812345678"}',
             '{"uid":2,"fullname":"","phone":"12345"}', '{"uid":3,"fullname":"骁澈"}']
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    rows = ingest.mask_member(ingest.parse_lines(df, SPECS["member"])).orderBy("uid").collect()
    assert [(r.fullname, r.password, r.phone) for r in rows] == [
        ("Axx", "******", "138*****5678"), (None, None, None), ("骁xx", None, None)]


def test_alternate_key_spellings(spark):
    lines = ['{"orderid":"1","createitme":"2023-06-05 07:50:25"}', '{"orderid":"2","createtime":"bad"}']
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    rows = ingest.parse_lines(df, SPECS["course_pay"]).orderBy("orderid").select(
        F.unix_timestamp("createtime").alias("t")).collect()
    assert [r.t for r in rows] == [1685951425, None]


def test_masked_set_is_a_parameter(spark):
    from lessonlake.functions.masking import mask_password
    # Made-up profile line.
    df = spark.createDataFrame([('{"uid":1,"email":"u1@mail.example.test","password":"pw"}',)], "value string")
    rows = ingest.parse_lines(df, SPECS["member"])
    masked = ingest.mask_member(rows, {**ingest.DEFAULT_MEMBER_MASKS, "email": mask_password}).first()
    assert (masked.email, masked.password) == ("******", "******")
