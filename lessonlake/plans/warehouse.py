"""The layered warehouse and its daily jobs.

Layers, all Parquet under one warehouse folder (see ``session.warehouse_root``):

- detail tables (``dwd_*``): typed rows of the raw logs, partitioned by dt/dn
  (dimension dumps without a day by dn);
- wide tables (``dws_*``) and the payment history ``dws_member_zipper``;
- report tables (``ads_*``), partitioned by dt/dn.

Every daily write replaces only the partitions it produces, so rerunning a day
never duplicates rows and other days survive. Jobs downstream of the loads read
the written detail tables (partition-pruned to the day) instead of re-parsing
raw JSON; a job whose input layer is missing builds it first.

A ``Warehouse`` can be passed wherever the plans take a raw-data root: the plans
then read detail tables from it.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StringType, StructField, StructType, TimestampType

from lessonlake import sources
from lessonlake.operators.history import OPEN_END, apply_days
from lessonlake.operators.loads import LoadedTable
from lessonlake.operators.writes import LoadMark, day_folder, hadoop_path, overwrite_day, with_keys, write_version
from lessonlake.plans import ingest, members, quizzes, sales
from lessonlake.plans.specs import SPECS, TableSpec
from lessonlake.session import warehouse_root

_TYPES = {"text": StringType(), "int": LongType(), "score": DecimalType(10, 1), "score0": DecimalType(10, 1),
          "money": DecimalType(20, 4), "time": TimestampType()}

MEMBER_TABLES = ["member", "member_regtype", "pcentermempaymoney", "vip_level", "base_website", "base_ad"]
QUIZ_TABLES = ["qz_member_paper_question", "qz_paper", "qz_point", "qz_center", "qz_question", "qz_question_type",
               "qz_point_question", "qz_site_course", "qz_course", "qz_course_edusubject", "qz_website", "qz_major",
               "qz_business", "qz_paper_view", "qz_center_paper", "qz_chapter_list", "qz_chapter"]
SALES_TABLES = ["sale_course", "course_shopping_cart", "course_pay"]


DAYS_AT_ONCE = 4  # independent days that a backfill builds side by side


def spec_schema(spec: TableSpec) -> StructType:
    fields = []
    for col in spec.columns:
        fields.append(StructField(col.name, _TYPES[col.kind]))
        if col.name == "regsource" and "regsourcename" in spec.derived:
            fields.append(StructField("regsourcename", StringType()))
    return StructType(fields)


class Warehouse:
    """Table locations for the warehouse built from the raw data under ``raw_root``."""

    def __init__(self, spark: SparkSession, raw_root: str, path: str | None = None):
        self.spark = spark
        self.raw_root = raw_root
        self.path = (path or warehouse_root(spark, raw_root)).rstrip("/")
        self._loaded: dict[str, LoadedTable] = {}

    def table_path(self, table: str) -> str:
        return f"{self.path}/{table}"

    def exists(self, table: str) -> bool:
        hpath, fs = hadoop_path(self.spark, self.table_path(table))
        return bool(fs.exists(hpath))

    # Detail layer ---------------------------------------------------------------------

    def loaded(self, key: str) -> LoadedTable:
        if key not in self._loaded:
            spec = SPECS[key]
            self._loaded[key] = LoadedTable(self.spark, self.table_path(spec.table), spec_schema(spec),
                                            ["dt", "dn"] if spec.dated else ["dn"])
        return self._loaded[key]

    def ensure(self, keys: list[str]) -> None:
        """Bring detail tables up to date with their raw logs; only new and changed files are parsed."""
        files: dict[str, dict[str, str]] = {}
        for key in keys:
            log = "dim_log" if SPECS[key].from_dump else SPECS[key].source
            if log not in files:
                files[log] = sources.table_files(self.spark, self.raw_root, log)
            self.loaded(key).follow(files[log], lambda some: ingest.detail(self.spark, self.raw_root, key, some))

    def detail(self, key: str) -> DataFrame:
        """A detail table: the written one when present, else parsed from the raw logs."""
        if self.exists(SPECS[key].table):
            return self.loaded(key).read()
        return ingest.detail(self.spark, self.raw_root, key)

    def state(self, keys: list[str], first: str | None = None, last: str | None = None) -> str:
        """Digest of what detail tables hold from day ``first`` to ``last`` (undated tables: of all they hold)."""
        held = {key: sorted((day or "", *found) for day, found in self.loaded(key).days().items()
                            if not SPECS[key].dated or ((first is None or (day or "") >= first) and (last is None or (day or "") <= last)))
                for key in keys}
        return hashlib.sha256(json.dumps(held, sort_keys=True).encode()).hexdigest()[:32]

    # Other layers -----------------------------------------------------------------------

    def write_day(self, df: DataFrame, table: str, dt: str, rebalance: bool = True) -> DataFrame:
        """Replace the whole day ``dt`` of ``table`` with ``df``; return the day read back.

        A tenant that a rerun no longer has rows for disappears, also when nothing is left.
        """
        overwrite_day(df, self.table_path(table), dt, rebalance=rebalance)
        return self.read(table, df.schema).where(F.col("dt") == dt)

    def day(self, table: str, dt: str, state: str, build: Callable[[], DataFrame], rebalance: bool = True) -> DataFrame:
        """Day ``dt`` of ``table``, built and written unless it was already made from inputs in this ``state``."""
        mark = LoadMark(self.spark, day_folder(self.spark, self.table_path(table), dt), state)
        if mark.exists():
            return self.read(table, StructType.fromJson(json.loads(mark.note()))).where(F.col("dt") == dt)
        df = build()
        written = self.write_day(df, table, dt, rebalance)
        mark.set(df.schema.json())
        return written

    def quiz_dimension(self, name: str, dt: str) -> DataFrame:
        """One of the five quiz dimensions of day ``dt``."""
        return self.day(f"dws_qz_{name}", dt, self.state(QUIZ_TABLES, dt, dt),
                        lambda: quizzes.DIMENSIONS[name](self.spark, self, dt))

    def stored_days(self, table: str) -> set[str]:
        """Days that ``table`` has rows for."""
        if not self.exists(table):
            return set()
        stored = self.read(table, StructType.fromDDL("dt string, dn string"))
        return {row.dt for row in stored.select("dt").distinct().collect() if row.dt is not None}

    def read(self, table: str, schema: StructType) -> DataFrame:
        stored = self.spark.read.schema(schema).parquet(self.table_path(table))
        return with_keys(stored).select(*schema.names)  # Spark puts partition columns last


def _latest(df: DataFrame, dt: str | None) -> str:
    return dt or members.latest_day(df)


# Member jobs ---------------------------------------------------------------------------------

def member_detail_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the six member logs into detail tables; return the member rows.

    Member, registration and payment tables replace their dt/dn partitions; the
    VIP, website and ad dimensions replace their dn partitions. Names, passwords
    and phones are masked before anything is stored.
    """
    wh = Warehouse(spark, root)
    wh.ensure(MEMBER_TABLES)
    return wh.detail("member")


HISTORY_SCHEMA = ("uid bigint, paymoney decimal(20,4), vip_level string, start_time string, end_time string, "
                  "dn string")


def _history_days(wh: Warehouse, part: str) -> list[str]:
    """Days (yyyyMMdd) with a complete ``open`` or ``closed`` piece of the payment history."""
    hpath, fs = hadoop_path(wh.spark, f"{wh.table_path('dws_member_zipper')}/{part}")
    if not fs.exists(hpath):
        return []
    days = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if name.startswith("day=") and fs.exists(status.getPath().suffix("/_SUCCESS")):
            days.append(name.split("=", 1)[1])
    return sorted(days)


def payment_history(wh: Warehouse, dt: str) -> DataFrame:
    """The payment history as of day ``dt``: the open rows after ``dt`` plus every row closed up to it."""
    base = wh.table_path("dws_member_zipper")
    opened = [d for d in _history_days(wh, "open") if d <= dt]
    parts = [f"{base}/open/day={opened[-1]}"] if opened else []
    parts += [f"{base}/closed/day={d}" for d in _history_days(wh, "closed") if not opened or d <= opened[-1]]
    if not parts:
        return wh.spark.createDataFrame([], HISTORY_SCHEMA)
    return wh.spark.read.schema(HISTORY_SCHEMA).parquet(*parts)


def apply_payment_day(wh: Warehouse, dt: str) -> DataFrame:
    """Apply day ``dt`` (yyyyMMdd) to the payment history and return the history as of ``dt``.

    Every applied day remembers which payments it was made from. Where payments for an earlier
    day have arrived, changed or gone since, the history is built again from that day on, so
    the order in which days are applied or arrive does not matter.
    """
    wh.ensure(["pcentermempaymoney", "vip_level"])
    levels, before, rebuild = wh.state(["vip_level"]), None, False
    for day in sorted({dt, *_history_days(wh, "open")}):
        since = f"{before}~" if before else None  # sorts behind the day before and ahead of the next
        mark = LoadMark(wh.spark, f"{wh.table_path('dws_member_zipper')}/open/day={day}",
                        f"{levels}-{wh.state(['pcentermempaymoney'], since, day)}")
        rebuild = rebuild or not mark.exists()
        if rebuild:
            _build_payment_day(wh, day)
            mark.set()
        before = day
    return payment_history(wh, dt)


def _build_payment_day(wh: Warehouse, dt: str) -> None:
    """Write the pieces of the payment history for day ``dt``.

    The history is stored as immutable pieces: ``open/day=<d>`` holds the open rows
    after day d, ``closed/day=<d>`` the rows closed when day d was applied. A day
    starts from the open rows of the newest earlier day and adds the deltas of
    every day after it up to ``dt``, so its cost follows the number of members,
    not the length of the history, and rerunning a day rebuilds the same pieces
    (never adding money twice).
    """
    base = wh.table_path("dws_member_zipper")
    earlier = [d for d in _history_days(wh, "open") if d < dt]
    base_day = earlier[-1] if earlier else None
    if base_day:
        open_rows = wh.spark.read.schema(HISTORY_SCHEMA).parquet(f"{base}/open/day={base_day}")
    else:
        open_rows = wh.spark.createDataFrame([], HISTORY_SCHEMA)
    payments = wh.detail("pcentermempaymoney").where(F.col("dt") <= dt)
    if base_day:
        payments = payments.where(F.col("dt") > base_day)
    deltas = members.daily_deltas(payments, wh.detail("vip_level"),
                                  members.dump_bound(wh.spark, wh, "pcenterMemViplevel.log"))
    history = apply_days(open_rows, deltas.select("uid", "dn", "start_time", "paymoney", "vip_level"), ["uid", "dn"])
    history = history.select("uid", "paymoney", "vip_level", "start_time", "end_time", "dn")
    is_open = F.col("end_time") == F.lit(OPEN_END)
    write_version(history.where(~is_open), f"{base}/closed/day={dt}")
    write_version(history.where(is_open), f"{base}/open/day={dt}")


def _member_wide_day(wh: Warehouse, dt: str) -> tuple[DataFrame, str]:
    """The member wide table of day ``dt`` and the state of what it was made from."""
    state = f"{wh.state(['member'], dt, dt)}-{wh.state(MEMBER_TABLES[1:])}"
    wide = wh.day("dws_member", dt, state, lambda: members.build_member_wide(
        *[wh.detail(key) for key in ("member", "member_regtype", "pcentermempaymoney", "base_ad", "base_website", "vip_level")],
        dt, members.member_bounds(wh.spark, wh)), rebalance=False)
    return wide, state


def member_wide_daily(spark: SparkSession, root: str, dt: str | None = None) -> DataFrame:
    """Build the member wide table of day ``dt`` and extend the payment history with that day."""
    wh = Warehouse(spark, root)
    wh.ensure(MEMBER_TABLES)
    dt = _latest(wh.detail("member"), dt)
    written, _ = _member_wide_day(wh, dt)
    apply_payment_day(wh, dt)
    return written


REPORT_DIMENSIONS = {"appregurl": "ads_register_appregurlnum", "sitename": "ads_register_sitenamenum",
                     "regsourcename": "ads_register_regsourcenamenum", "adname": "ads_register_adnamenum",
                     "memberlevel": "ads_register_memberlevelnum", "vip_level": "ads_register_viplevelnum"}


def member_reports_daily(spark: SparkSession, root: str, dt: str | None = None) -> DataFrame:
    """Write the six member counts and the top-3 payers of day ``dt``; return the top-3 rows."""
    wh = Warehouse(spark, root)
    wh.ensure(MEMBER_TABLES)
    return _member_reports(wh, _latest(wh.detail("member"), dt))


def _member_reports(wh: Warehouse, dt: str) -> DataFrame:
    wide, state = _member_wide_day(wh, dt)
    for column, table in REPORT_DIMENSIONS.items():
        wh.day(table, dt, state, lambda: wide.groupBy(column, "dt", "dn").agg(F.count(F.lit(1)).alias("num")).select(
            column, "num", "dt", "dn"))
    return wh.day("ads_register_top3memberpay", dt, state, lambda: members.top_payers(wide, 3))


# Quiz jobs -----------------------------------------------------------------------------------

def quiz_detail_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the answer log and the sixteen quiz dimension dumps; return the answer rows."""
    wh = Warehouse(spark, root)
    wh.ensure(QUIZ_TABLES)
    return wh.detail("qz_member_paper_question")


def quiz_wide_daily(spark: SparkSession, root: str, dt: str | None = None) -> DataFrame:
    """Write the five quiz dimensions and the answer wide table of day ``dt``; return the latter."""
    wh = Warehouse(spark, root)
    wh.ensure(QUIZ_TABLES)
    return _quiz_wide_day(wh, quizzes.quiz_day(spark, wh, dt))


def _quiz_wide_day(wh: Warehouse, dt: str) -> DataFrame:
    return wh.day("dws_user_paper_detail", dt, wh.state(QUIZ_TABLES, dt, dt),
                  lambda: quizzes.build_user_paper_detail(wh.spark, wh, dt, spread=True), rebalance=False)


QUIZ_REPORTS = {"ads_paper_avgtimeandscore": quizzes.paper_avg_score_time,
                "ads_paper_maxdetail": quizzes.paper_score_extremes,
                "ads_paper_scoresegment_user": quizzes.paper_score_segments,
                "ads_top3_userdetail": quizzes.paper_top3_scores,
                "ads_low3_userdetail": quizzes.paper_bottom3_scores,
                "ads_user_question_detail": quizzes.question_error_rate,
                "ads_user_paper_detail": quizzes.paper_pass_rate}


def quiz_reports_daily(spark: SparkSession, root: str, dt: str | None = None) -> DataFrame:
    """Write the seven quiz reports of day ``dt``; return the paper pass-rate rows."""
    wh = Warehouse(spark, root)
    wh.ensure(QUIZ_TABLES)
    return _quiz_reports(wh, quizzes.quiz_day(spark, wh, dt))


def _quiz_reports(wh: Warehouse, dt: str) -> DataFrame:
    state, written = wh.state(QUIZ_TABLES, dt, dt), {}
    for table, report in QUIZ_REPORTS.items():
        written[table] = wh.day(table, dt, state, lambda: report(wh.spark, wh, dt))
    return written["ads_user_paper_detail"]


# Sales jobs ----------------------------------------------------------------------------------

def sales_detail_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the course catalogue, cart and payment logs; return the cart rows."""
    wh = Warehouse(spark, root)
    wh.ensure(SALES_TABLES)
    return wh.detail("course_shopping_cart")


def sales_wide_daily(spark: SparkSession, root: str, dt: str | None = None) -> DataFrame:
    """Write the course sales wide table of day ``dt``; return its rows."""
    wh = Warehouse(spark, root)
    wh.ensure(SALES_TABLES)
    return _sales_wide_day(wh, sales.sales_day(spark, wh, dt))


def _sales_wide_day(wh: Warehouse, dt: str) -> DataFrame:
    return wh.day("dws_salecourse_detail", dt, wh.state(SALES_TABLES, dt, dt), lambda: sales.sales_detail(wh.spark, wh, dt),
                  rebalance=False)


# Everything ----------------------------------------------------------------------------------

def warehouse_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Bring every layer and every day of the warehouse up to date; count the stored rows.

    One row per table, day and tenant with rows: table_name, dt, dn, n_rows. Days whose inputs
    have not changed since they were built are left alone, so the first run builds everything
    and later ones cost what is new. Days that have left the logs are emptied. The days are
    independent of each other; a few are built at a time to keep the cluster busy.
    """
    wh = Warehouse(spark, root)
    days: dict[str, set[str]] = {}
    for name, tables in (("member", MEMBER_TABLES), ("quiz", QUIZ_TABLES), ("sales", SALES_TABLES)):
        wh.ensure(tables)
        days[name] = {day for key in tables if SPECS[key].dated for day in wh.loaded(key).days() if day is not None}
    built = {"member": ("dws_member", _member_reports), "sales": ("dws_salecourse_detail", _sales_wide_day),
             "quiz": ("dws_user_paper_detail", lambda wh, dt: (_quiz_wide_day(wh, dt), _quiz_reports(wh, dt)))}
    jobs = [(job, dt) for name, (table, job) in built.items() for dt in sorted(days[name] | wh.stored_days(table))]
    with ThreadPoolExecutor(DAYS_AT_ONCE) as pool:
        list(pool.map(inheritable_thread_target(spark)(lambda job: job[0](wh, job[1])), jobs))
    paid = [day for day in wh.loaded("pcentermempaymoney").days() if day and re.fullmatch("[0-9]{8}", day)]
    history = apply_payment_day(wh, max([*paid, *_history_days(wh, "open")], default="19700101"))

    counts = [history.groupBy("dn").agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit("dws_member_zipper").alias("table_name"), F.lit(None).cast("string").alias("dt"), "dn", "n_rows")]
    for key in [*MEMBER_TABLES, *QUIZ_TABLES, *SALES_TABLES]:
        counts.append(_stored_rows(wh.detail(key), SPECS[key].table, SPECS[key].dated))
    keys = StructType.fromDDL("dt string, dn string")
    for table in ["dws_member", *REPORT_DIMENSIONS.values(), "ads_register_top3memberpay", "dws_user_paper_detail",
                  *[f"dws_qz_{name}" for name in quizzes.DIMENSIONS], *QUIZ_REPORTS, "dws_salecourse_detail"]:
        if wh.exists(table):
            counts.append(_stored_rows(wh.read(table, keys), table))
    return reduce(DataFrame.unionByName, counts)


def _stored_rows(df: DataFrame, table: str, dated: bool = True) -> DataFrame:
    day = F.col("dt") if dated else F.lit(None).cast("string")
    return df.groupBy(day.alias("dt"), "dn").agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(table).alias("table_name"), "dt", "dn", "n_rows")
