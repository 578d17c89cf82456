import os
import tempfile

import pytest
from pyspark.sql import functions as F

from lessonlake.plans import quarantine
from lessonlake.streaming import pages, quiz, registrations, serving

from .compare import  spark_rows

BATCH = {
    "registrations_running_total": registrations.registrations_running_total,
    "registrations_sliding": registrations.registrations_sliding,
    "quiz_question_history": quiz.quiz_question_history,
    "quiz_mastery": quiz.quiz_mastery,
    "page_jump_counts": pages.page_jump_counts,
    "page_conversion_rate": pages.page_conversion_rate,
    "ip_province_lookup": pages.ip_province_lookup,
    "province_running_total": pages.province_running_total,
    "province_top3": pages.province_top3,
    "stream_record_quarantine": quarantine.stream_record_quarantine,
    "raw_line_quarantine": quarantine.raw_line_quarantine,
}


def _split_topic(spark, root, topic):
    """Copy a topic table into two files (early and late arrivals) in a fresh folder."""
    folder = tempfile.mkdtemp(prefix="topic-")
    df = spark.read.parquet(os.path.join(root, f"{topic}.parquet"))
    cut = df.agg(F.percentile_approx("kafka_ts", 0.5)).first()[0]
    first, second = os.path.join(folder, "part1"), os.path.join(folder, "part2")
    df.where(F.col("kafka_ts") < cut).coalesce(1).write.parquet(first)
    df.where(F.col("kafka_ts") >= cut).coalesce(1).write.parquet(second)
    live = os.path.join(folder, "live")
    os.makedirs(live)
    return folder, live, [first, second]


def _add(src, live, tag):
    for name in os.listdir(src):
        if name.endswith(".parquet"):
            os.link(os.path.join(src, name), os.path.join(live, f"{tag}-{name}"))


@pytest.mark.parametrize("job,batch,topic", [
    (registrations.register_stream_job, registrations.registrations_running_total, "register_topic"),
    (quiz.quiz_mastery_stream_job, quiz.quiz_mastery, "qz_log_topic"),
    (pages.page_stream_job, pages.page_conversion_rate, "page_topic"),
])
def test_stream_job_resumes_and_equals_batch(spark, sf_mid, job, batch, topic):
    folder, live, parts = _split_topic(spark, sf_mid, topic)
    sink, checkpoint = os.path.join(folder, "serving"), os.path.join(folder, "checkpoints")
    _add(parts[0], live, "a")
    job(spark, sf_mid, source=live, sink=sink, checkpoint=checkpoint)
    _add(parts[1], live, "b")
    result = job(spark, sf_mid, source=live, sink=sink, checkpoint=checkpoint)
    assert spark_rows(result) == spark_rows(batch(spark, sf_mid))
    # A third run with nothing new changes nothing.
    again = job(spark, sf_mid, source=live, sink=sink, checkpoint=checkpoint)
    assert spark_rows(again) == spark_rows(batch(spark, sf_mid))
    if topic == "page_topic":
        totals = serving.read_current(spark, os.path.join(sink, "tmp_city_num_detail"), pages.PROVINCE_SCHEMA,
                                      ["province"])
        assert spark_rows(totals) == spark_rows(pages.province_running_total(spark, sf_mid))
        top = serving.read_current(spark, os.path.join(sink, "top_city_num"), pages.PROVINCE_SCHEMA)
        assert spark_rows(top) == spark_rows(pages.province_top3(spark, sf_mid))
    if topic == "qz_log_topic":
        hist = serving.read_current(spark, os.path.join(sink, "qz_point_history"), quiz.HISTORY_SCHEMA, quiz.KEYS)
        assert spark_rows(hist) == spark_rows(quiz.quiz_question_history(spark, sf_mid))


def test_sliding_windows_cover_ten_windows(spark):
    # Made-up registration messages.
    rows = [(0, 0, None, "7\t2\t2023-06-05 00:00:03"), (0, 1, None, "7\t2\t"), (0, 2, None, "8\t9\tt")]
    topic = spark.createDataFrame(rows, "kafka_partition int, kafka_offset bigint, kafka_ts timestamp, value string")
    from lessonlake.streaming.messages import register_events
    events = register_events(topic)
    assert sorted(r.platform for r in events.collect()) == ["APP", "other"]
    windows = registrations.sliding_counts(events).collect()
    assert len(windows) == 10 and all(r.num == 1 for r in windows)


def test_conversion_rate_worked_example(spark):
    totals = spark.createDataFrame([(1, 8), (2, 1)], "page_id bigint, num bigint")
    rows = pages.conversion_rates(spark, totals).orderBy("page_id").collect()
    assert [r.jump_rate for r in rows] == ["100%", "12%", "0%"]
    odd = spark.createDataFrame([(1, 40), (2, 23), (3, 0)], "page_id bigint, num bigint")
    assert pages.conversion_rates(spark, odd).orderBy("page_id").collect()[1].jump_rate == "58%"


def test_mastery_worked_example(spark):
    # Made-up answers: q1 right, q1 wrong, q2 right, q2 right, q3 wrong.
    msgs = ["1\t1\t1\t1\t1\tt1", "1\t1\t1\t1\t0\tt2", "1\t1\t1\t2\t1\tt3", "1\t1\t1\t2\t1\tt4", "1\t1\t1\t3\t0\tt5"]
    topic = spark.createDataFrame([(0, i, None, m) for i, m in enumerate(msgs)],
                                  "kafka_partition int, kafka_offset bigint, kafka_ts timestamp, value string")
    from lessonlake.streaming.messages import quiz_events
    r = quiz.mastery_rows(quiz.point_state(quiz_events(topic))).first()
    assert (r.qz_sum, r.qz_count, r.qz_istrue) == (5, 3, 3)
    assert abs(r.correct_rate - 0.6) < 1e-12 and abs(r.mastery_rate - 0.06) < 1e-12


def test_running_totals_merge(spark):
    history = spark.createDataFrame([("A", 5), ("B", 1)], "province string, num bigint")
    batch = spark.createDataFrame([("B", 2), ("C", 4)], "province string, num bigint")
    merged = serving.add_counts(history, batch, ["province"], "num")
    assert sorted(map(tuple, merged.collect())) == [("A", 5), ("B", 3), ("C", 4)]


def test_range_lookup_ends_and_gaps(spark):
    from lessonlake.operators.ranges import range_lookup
    # Made-up range 10.0.0.0 .. 10.4.255.255 and points at both ends and just past it.
    ranges = spark.createDataFrame([(167772160, 168099839, "R")], "start_ip bigint, end_ip bigint, region string")
    points = spark.createDataFrame([(167772160,), (168099839,), (168099840,), (None,)], "ip bigint")
    got = sorted((r.ip is None, r.ip, r.region) for r in range_lookup(points, "ip", ranges, "start_ip", "end_ip").collect())
    assert got == [(False, 167772160, "R"), (False, 168099839, "R"), (False, 168099840, None), (True, None, None)]


def test_stream_job_with_rocksdb_state(spark, sf_small):
    from lessonlake.session import DEFAULT_CONF
    key = "spark.sql.streaming.stateStore.providerClass"
    old = spark.conf.get(key)
    spark.conf.set(key, DEFAULT_CONF[key])
    try:
        folder = tempfile.mkdtemp(prefix="rocks-")
        result = quiz.quiz_mastery_stream_job(spark, sf_small, sink=os.path.join(folder, "serving"),
                                              checkpoint=os.path.join(folder, "checkpoints"))
        assert spark_rows(result) == spark_rows(quiz.quiz_mastery(spark, sf_small))
    finally:
        spark.conf.set(key, old)


def test_rate_capped_stream_runs_many_batches(spark, sf_small):
    folder = tempfile.mkdtemp(prefix="capped-")
    live = os.path.join(folder, "live")
    spark.read.parquet(os.path.join(sf_small, "page_topic.parquet")).repartition(4).write.parquet(live)
    sink, checkpoint = os.path.join(folder, "serving"), os.path.join(folder, "checkpoints")
    result = pages.page_stream_job(spark, sf_small, source=live, sink=sink, checkpoint=checkpoint,
                                   max_files_per_trigger=1)
    assert len(serving.versions(spark, os.path.join(sink, "page_jump_counts"))) >= 4
    assert spark_rows(result) == spark_rows(pages.page_conversion_rate(spark, sf_small))


def test_serving_table_compacts_and_replays(spark):
    folder = tempfile.mkdtemp(prefix="serving-")
    path, schema = os.path.join(folder, "t"), "k string, v bigint"
    batches = [[("a", 1), ("b", 1)], [("a", 2)], [("c", 5)], [("b", 7), ("c", 6)], [("a", 9)]]
    for i, rows in enumerate(batches):
        serving.upsert(spark.createDataFrame(rows, schema), path, ["k"], i, schema, compact_every=2)
    serving.upsert(spark.createDataFrame(batches[3], schema), path, ["k"], 3, schema, compact_every=2)  # a replay
    got = sorted(map(tuple, serving.read_current(spark, path, schema, ["k"]).collect()))
    assert got == [("a", 9), ("b", 7), ("c", 6)]
    as_of_2 = sorted(map(tuple, serving.read_current(spark, path, schema, ["k"], before=3).collect()))
    assert as_of_2 == [("a", 2), ("b", 1), ("c", 5)]


@pytest.mark.parametrize("job,batch", [
    (registrations.register_stream_job, registrations.registrations_running_total),
    (quiz.quiz_mastery_stream_job, quiz.quiz_mastery),
    (pages.page_stream_job, pages.page_conversion_rate),
])
def test_stream_jobs_on_odd_rows(spark, odd_dir, job, batch):
    folder = tempfile.mkdtemp(prefix="odd-stream-")
    result = job(spark, odd_dir, sink=os.path.join(folder, "serving"), checkpoint=os.path.join(folder, "checkpoints"))
    assert spark_rows(result) == spark_rows(batch(spark, odd_dir))


def test_range_lookup_wide_ranges_and_top_address(spark):
    from lessonlake.functions.ip import ipv4_to_number
    from lessonlake.operators.ranges import range_lookup
    # Made-up ranges: one spanning four /16 blocks, one ending at 255.255.255.255.
    ranges = spark.createDataFrame([(0, 262143, "a|b|P1|c|d"), (4294901760, 4294967295, "a|b|P2|c|d")],
                                   "start_ip bigint, end_ip bigint, region string")
    ips = ["0.0.0.0", "0.1.2.3", "0.3.255.255", "0.4.0.0", "255.255.0.0", "255.255.255.255", "256.1.1.1", "1.2.3"]
    points = spark.createDataFrame([(ip,) for ip in ips], "ip string").withColumn("n", ipv4_to_number(F.col("ip")))
    got = {r.ip: r.region for r in range_lookup(points, "n", ranges, "start_ip", "end_ip").collect()}
    assert got == {"0.0.0.0": "a|b|P1|c|d", "0.1.2.3": "a|b|P1|c|d", "0.3.255.255": "a|b|P1|c|d", "0.4.0.0": None,
                   "255.255.0.0": "a|b|P2|c|d", "255.255.255.255": "a|b|P2|c|d", "256.1.1.1": None, "1.2.3": None}


def test_stream_windows_equal_batch_windows(spark, sf_small):
    folder = tempfile.mkdtemp(prefix="windows-")
    sink = os.path.join(folder, "serving")
    source = os.path.join(folder, "topic")
    topic = spark.read.parquet(os.path.join(sf_small, "register_topic.parquet")).toPandas().sort_values("kafka_ts")
    for k in range(4):  # newest messages in the oldest file, one file per batch
        part = topic.iloc[len(topic) * (3 - k) // 4:len(topic) * (4 - k) // 4]
        spark.createDataFrame(part, "kafka_partition int, kafka_offset bigint, kafka_ts timestamp, value string").coalesce(
            1).write.mode("append").parquet(source)
    registrations.register_stream_job(spark, sf_small, source=source, sink=sink, max_files_per_trigger=1,
                                      checkpoint=os.path.join(folder, "checkpoints"))
    windows = serving.read_current(spark, os.path.join(sink, "register_window_num"), registrations.WINDOWS_SCHEMA,
                                   ["window_start", "window_end", "platform"])
    assert spark_rows(windows) == spark_rows(registrations.registrations_sliding(spark, sf_small))


def test_stream_job_takes_a_streaming_table(spark, sf_small):
    from lessonlake.streaming.sources import file_topic_stream
    folder = tempfile.mkdtemp(prefix="given-stream-")
    messages = file_topic_stream(spark, os.path.join(sf_small, "qz_log_topic.parquet"))
    result = quiz.quiz_mastery_stream_job(spark, sf_small, source=messages, sink=os.path.join(folder, "serving"),
                                          checkpoint=os.path.join(folder, "checkpoints"))
    assert spark_rows(result) == spark_rows(quiz.quiz_mastery(spark, sf_small))
