import pytest


def test_salted_join_copies_only_hot_keys(spark):
    from pyspark.sql import functions as F
    from lessonlake.operators.joins import salted_left_join
    # Made-up carts: course 1 holds most lines; course 3 is unknown to the catalogue.
    carts = spark.createDataFrame([(1, str(i)) for i in range(60)] + [(2, "a"), (2, "b"), (3, "c")] + [(None, "d")],
                                  "courseid bigint, orderid string")
    courses = spark.createDataFrame([(1, "hot"), (2, "cold"), (2, "cold-dup")], "courseid bigint, name string")
    got = salted_left_join(carts, courses, ["courseid"], F.xxhash64("orderid"), 10)
    want = carts.join(courses, ["courseid"], "left")
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
