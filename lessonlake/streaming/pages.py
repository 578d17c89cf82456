"""Page stream: page transitions, purchase-funnel conversion, and page views by province.

- Transition counts are kept per (previous page, page, next page); page totals
  are their sums per page.
- The funnel is pages 1 -> 2 -> 3: page 1 is 100%, each later step is its
  visits over the previous step's, as a rate and as whole-percent text.
- Each message's IPv4 address is resolved to a province through the IP range
  table with a bucketed range lookup (see ``operators.ranges``); addresses that
  are missing, malformed or in no range count as 'unknown'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lessonlake import sources
from lessonlake.functions.ip import ipv4_to_number
from lessonlake.functions.numbers import whole_percent_text
from lessonlake.operators.ranges import range_lookup
from lessonlake.streaming import serving
from lessonlake.streaming.messages import page_messages
from lessonlake.streaming.sources import BACKLOG, supervise, topic_stream

FUNNEL = (1, 2, 3)
JUMP_SCHEMA = "last_page_id string, page_id bigint, next_page_id string, num bigint"
JUMP_KEYS = ["last_page_id", "page_id", "next_page_id"]
RATE_SCHEMA = "page_id bigint, num bigint, rate double, jump_rate string"
PROVINCE_SCHEMA = "province string, num bigint"


def jump_counts(messages: DataFrame) -> DataFrame:
    pages = messages.where(F.col("page_number").isNotNull())
    return (pages.groupBy("last_page_id", F.col("page_number").alias("page_id"), "next_page_id")
            .agg(F.count(F.lit(1)).alias("num")))


def conversion_rates(spark: SparkSession, page_totals: DataFrame, funnel: tuple[int, ...] = FUNNEL) -> DataFrame:
    """Visits per funnel page (0 when none) and step rate over the previous page."""
    steps = spark.createDataFrame([(p, i) for i, p in enumerate(funnel)], "page_id bigint, step int")
    totals = page_totals.where(F.col("page_id").isin(*funnel)).groupBy("page_id").agg(F.sum("num").alias("num"))
    rows = steps.join(F.broadcast(totals), "page_id", "left").select(
        "page_id", "step", F.coalesce(F.col("num"), F.lit(0)).cast("bigint").alias("num"))
    prev = F.lag("num").over(Window.orderBy("step"))
    first = F.col("step") == 0
    rate = F.when(first, F.lit(1.0)).when(prev == 0, F.lit(0.0)).otherwise(F.col("num") / prev)
    text = F.when(first, F.lit("100%")).otherwise(whole_percent_text(F.col("num"), prev))
    return rows.select("page_id", "num", rate.alias("rate"), text.alias("jump_rate"))


def with_province(messages: DataFrame, ip_ranges: DataFrame) -> DataFrame:
    """Add ``province``: third '|' field of the region whose range holds the ip, else 'unknown'."""
    located = range_lookup(messages.withColumn("_ip", ipv4_to_number(F.col("ip_text"))), "_ip",
                           ip_ranges.select("start_ip", "end_ip", "region"), "start_ip", "end_ip")
    province = F.when(F.col("region").isNotNull(), F.split_part(F.col("region"), F.lit("|"), F.lit(3)))
    return located.withColumn("province", F.coalesce(province, F.lit("unknown"))).drop("_ip", "region")


def province_counts(located: DataFrame) -> DataFrame:
    return located.groupBy("province").agg(F.count(F.lit(1)).alias("num"))


def top_provinces(totals: DataFrame, n: int = 3) -> DataFrame:
    return totals.orderBy(F.col("num").desc(), F.col("province").asc()).limit(n)


def _messages(spark: SparkSession, root: str) -> DataFrame:
    return page_messages(sources.read_topic(spark, root, "page_topic"))


def page_jump_counts(spark: SparkSession, root: str) -> DataFrame:
    """Count of each (previous page, page, next page) transition over the page topic."""
    return jump_counts(_messages(spark, root))


def page_conversion_rate(spark: SparkSession, root: str) -> DataFrame:
    """Funnel pages 1, 2, 3: visits, step rate and whole-percent text."""
    return conversion_rates(spark, jump_counts(_messages(spark, root)))


def ip_province_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Province of every page message that is one JSON object."""
    located = with_province(_messages(spark, root), sources.read_ip_ranges(spark, root))
    return located.select("kafka_partition", "kafka_offset", F.col("ip_text").alias("ip"), "province")


def province_running_total(spark: SparkSession, root: str) -> DataFrame:
    """All-time page views per province."""
    return province_counts(with_province(_messages(spark, root), sources.read_ip_ranges(spark, root)))


def province_top3(spark: SparkSession, root: str) -> DataFrame:
    """The three provinces with the most page views (ties by name)."""
    return top_provinces(province_running_total(spark, root), 3)


def start_page_stream(spark: SparkSession, root: str, source: str | DataFrame | None = None, sink: str | None = None,
                      checkpoint: str | None = None, max_files_per_trigger: int | None = None,
                      trigger: dict | None = None) -> list[StreamingQuery]:
    """Start the two page queries; see ``page_stream_job``."""
    source = source if source is not None else sources.table_path(root, "page_topic")
    sink, checkpoint = serving.folders(spark, root, sink, checkpoint)
    messages = page_messages(topic_stream(spark, source, max_files_per_trigger))

    def write_jumps(batch: DataFrame, batch_id: int) -> None:
        serving.upsert(batch, f"{sink}/page_jump_counts", JUMP_KEYS, batch_id, JUMP_SCHEMA)
        counts = serving.read_current(spark, f"{sink}/page_jump_counts", JUMP_SCHEMA, JUMP_KEYS, before=batch_id + 1)
        serving.replace(conversion_rates(spark, counts), f"{sink}/page_jump_rate", batch_id)

    def write_provinces(batch: DataFrame, batch_id: int) -> None:
        serving.upsert(batch, f"{sink}/tmp_city_num_detail", ["province"], batch_id, PROVINCE_SCHEMA)
        totals = serving.read_current(spark, f"{sink}/tmp_city_num_detail", PROVINCE_SCHEMA, ["province"], before=batch_id + 1)
        serving.replace(top_provinces(totals), f"{sink}/top_city_num", batch_id)

    jumps = (jump_counts(messages).writeStream.outputMode("update")
             .option("checkpointLocation", f"{checkpoint}/page_jump_counts")
             .foreachBatch(write_jumps).trigger(**(trigger or BACKLOG)).start())
    ranges = sources.read_ip_ranges(spark, root)
    provinces = (province_counts(with_province(messages, ranges)).writeStream.outputMode("update")
                 .option("checkpointLocation", f"{checkpoint}/tmp_city_num_detail")
                 .foreachBatch(write_provinces).trigger(**(trigger or BACKLOG)).start())
    return [jumps, provinces]


def page_stream_job(spark: SparkSession, root: str, sink: str | None = None, **options) -> DataFrame:
    """Run the page stream over everything available; return the funnel conversion rows.

    Keeps ``page_jump_counts`` (upsert) and ``page_jump_rate`` (replaced from the
    new counts after each batch), and ``tmp_city_num_detail`` (upsert) with
    ``top_city_num`` (replaced after each batch). Messages that are not JSON or
    lack an integer page id are dropped from the page counts.

    ``source`` is a folder of captured messages or a streaming DataFrame with the same columns.
    With a ``trigger`` such as ``{"processingTime": "3 seconds"}`` the job runs until it is stopped.
    When one query fails, the other is stopped and the job ends with the error.
    """
    supervise(start_page_stream(spark, root, sink=sink, **options))
    sink, _ = serving.folders(spark, root, sink)
    return serving.read_current(spark, f"{sink}/page_jump_rate", RATE_SCHEMA)
