"""The lasting stream service: restarts, failures, and stored pieces that stay few."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from lessonlake import sources
from lessonlake.streaming import pages, quiz, registrations, serving
from lessonlake.streaming.service import STREAMS, topic_progress, topic_streams_job
from lessonlake.streaming.sources import supervise

from .compare import spark_rows


def test_service_goes_on_where_it_stopped(spark, sf_small, tmp_path):
    """Three runs over topics that grow by a file before each; every run takes one file per batch."""
    root = str(tmp_path / "raw")
    os.makedirs(root)
    os.symlink(os.path.join(sf_small, "ip_ranges.parquet"), os.path.join(root, "ip_ranges.parquet"))
    topics = {topic: pq.read_table(os.path.join(sf_small, f"{topic}.parquet")) for topic in STREAMS}
    options = {"sink": str(tmp_path / "serving"), "checkpoint": str(tmp_path / "checkpoints"), "max_files_per_trigger": 1}
    for part in range(3):
        for topic, rows in topics.items():
            os.makedirs(os.path.join(root, f"{topic}.parquet"), exist_ok=True)
            size = len(rows) // 3 + 1
            pq.write_table(rows.slice(part * size, size), os.path.join(root, f"{topic}.parquet", f"{part}.parquet"))
        progress = topic_streams_job(spark, root, **options)
    expected = [sources.read_topic(spark, sf_small, topic).groupBy("kafka_partition").agg(
        (F.max("kafka_offset") + 1).alias("until"), F.count("*").alias("n")).select(F.lit(topic), "*") for topic in STREAMS]
    assert spark_rows(progress) == sorted(row for df in expected for row in spark_rows(df))
    assert spark_rows(topic_progress(spark, root, options["sink"])) == spark_rows(progress)
    sink = options["sink"]
    for table, schema, keys, query in [
            ("register_platform_num", registrations.TOTALS_SCHEMA, ["platform"], registrations.registrations_running_total),
            ("qz_point_detail", quiz.DETAIL_SCHEMA, quiz.KEYS, quiz.quiz_mastery),
            ("page_jump_rate", pages.RATE_SCHEMA, None, pages.page_conversion_rate),
            ("top_city_num", pages.PROVINCE_SCHEMA, None, pages.province_top3)]:
        assert spark_rows(serving.read_current(spark, f"{sink}/{table}", schema, keys)) == spark_rows(query(spark, sf_small))


@pytest.mark.parametrize("failing", [0, 1])
def test_a_failed_query_ends_the_others(spark, tmp_path, failing):
    def fail(df, batch_id):
        raise ValueError("made to fail")

    queries = [spark.readStream.format("rate").load().writeStream.foreachBatch(fail if i == failing else lambda df, batch_id: None)
               .option("checkpointLocation", str(tmp_path / str(i))).trigger(processingTime="1 second").start() for i in range(2)]
    with pytest.raises(StreamingQueryException, match="made to fail"):
        supervise(queries)
    assert not any(query.isActive for query in queries)


def test_stored_pieces_stay_few(spark, tmp_path):
    upserted, replaced = str(tmp_path / "upserted"), str(tmp_path / "replaced")
    older = str(tmp_path / "upserted" / "delta" / "batch=0")
    spark.createDataFrame([(7, -1)], "k int, v int").write.parquet(older)  # by an earlier run
    for batch in range(1, 41):
        rows = spark.createDataFrame([(batch % 7, batch)], "k int, v int").coalesce(1)
        serving.upsert(rows, upserted, ["k"], batch, "k int, v int", compact_every=4)
        serving.replace(rows, replaced, batch)
    assert len(serving.versions(spark, upserted)) <= 4 * serving.SNAPSHOTS_KEPT
    assert len(serving.versions(spark, replaced)) == serving.SNAPSHOTS_KEPT
    assert os.path.exists(older)
    latest = {b % 7: b for b in range(1, 41)} | {7: -1}
    assert dict(map(tuple, serving.read_current(spark, upserted, "k int, v int", ["k"]).collect())) == latest
