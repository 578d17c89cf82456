"""Member subject: wide table, payment history and daily member reports.

Plan shape for the wide table (one row per member of the day and tenant):

- payments and registrations are aggregated per (uid, dn) *before* joining, so no
  payment fans out the 41-column row and each side is shuffled once, already
  hash-partitioned on the join key; the payment log is parsed once for both the
  money and the VIP attributes;
- the tenant-scoped dimensions (ads, websites, VIP levels) are de-duplicated and
  broadcast only after their size is measured;
- every lookup matches ``dn`` as well as its id.

Ties are broken on column values, never on row order, so results are stable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lessonlake import sources
from lessonlake.operators.history import backfill_history
from lessonlake.operators.joins import broadcast_if_bounded, dedupe_by_key
from lessonlake.plans.ingest import day_of, detail

OPEN_END = "9999-12-31"

WIDE_COLUMNS = [
    "uid", "ad_id", "fullname", "iconurl", "lastlogin", "mailaddr", "memberlevel", "password", "paymoney",
    "phone", "qq", "register", "regupdatetime", "unitname", "userip", "zipcode", "appkey", "appregurl",
    "bdp_uuid", "reg_createtime", "isranreg", "regsource", "regsourcename", "adname", "siteid", "sitename",
    "siteurl", "site_delete", "site_createtime", "site_creator", "vip_id", "vip_level", "vip_start_time",
    "vip_end_time", "vip_last_modify_time", "vip_max_free", "vip_min_free", "vip_next_level", "vip_operator",
    "dt", "dn",
]

WIDE_SCHEMA = ", ".join(
    f"{c} {'bigint' if c in ('uid', 'ad_id', 'siteid', 'site_delete', 'vip_id') else 'decimal(20,4)' if c == 'paymoney' else 'string'}"
    for c in WIDE_COLUMNS)


UNKNOWN_SIZE = (1 << 62, 1 << 62)


def dump_bound(spark: SparkSession, root, dump: str, sizes: dict | None = None, dt: str | None = None) -> tuple[int, int]:
    """(rows, bytes) bound of a table holding at most one row per line of ``dump`` (of day ``dt``, if given).

    Without any such line nothing is known: stored rows may come from a dump that is gone.
    """
    sizes = sizes if sizes is not None else sources.dump_sizes(spark, getattr(root, "raw_root", root), dt)
    if dump not in sizes:
        return UNKNOWN_SIZE
    lines, size = sizes[dump]
    return lines, size + 256 * lines


def latest_day(df: DataFrame) -> str:
    """The latest business day present (the default day of a daily job)."""
    return df.agg(F.max("dt")).first()[0]


# Building blocks ------------------------------------------------------------------------

def members_of_day(members: DataFrame, dt: str) -> DataFrame:
    """One row per (uid, dn) among members of day ``dt``: the least row, columns compared in order."""
    cols = members.columns
    # The group keys are output as themselves (not re-extracted from the struct) so
    # the result stays known to be hash-partitioned on (uid, dn) for the joins.
    rest = [F.col(f"m.{c}").alias(c) for c in cols if c not in ("uid", "dn")]
    least = day_of(members, dt).groupBy("uid", "dn").agg(F.min(F.struct(*cols)).alias("m"))
    return least.select("uid", *rest, "dn").select(*cols)


def first_registration(regtypes: DataFrame) -> DataFrame:
    """Per (uid, dn), the registration with the least createtime (any day); ties on the other columns."""
    order = [F.col("createtime").isNull().alias("_no_time"), "createtime", "appkey", "appregurl", "bdp_uuid",
             "isranreg", "regsource", "regsourcename", "websiteid", "dt"]
    return (regtypes.groupBy("uid", "dn").agg(F.min(F.struct(*order)).alias("r"))
            .select("uid", "dn", "r.appkey", "r.appregurl", "r.bdp_uuid", F.col("r.createtime").alias("reg_createtime"),
                    "r.isranreg", "r.regsource", "r.regsourcename", "r.websiteid"))


def payment_summary(payments: DataFrame, vip_levels: DataFrame, vip_bound: tuple[int, int]) -> DataFrame:
    """Per (uid, dn): lifetime money and the VIP attributes of the levels its payments match.

    - paymoney: sum of all payments (text read as decimal(20,4)), repeats counted;
      NULL when none has an amount.
    - vip_level, vip_end_time, vip_last_modify_time, vip_next_level: text maxima
      over matched levels; vip_start_time: text minimum.
    - vip_id, vip_max_free, vip_min_free, vip_operator: from the least matched
      vip_id (ties on the other columns).

    One pass: payments are reduced per (uid, dn, vip_id) (partially, before the
    shuffle), VIP levels per (vip_id, dn) so the lookup cannot multiply money, and
    one aggregate per member combines both. The payment log is parsed once.
    """
    by_vip = payments.groupBy("uid", "dn", "vip_id").agg(
        F.sum(F.col("paymoney").try_cast("decimal(20,4)")).alias("money"))
    levels = vip_levels.groupBy("vip_id", "dn").agg(
        F.max("vip_level").alias("l_level"), F.min("start_time").alias("l_start"),
        F.max("end_time").alias("l_end"), F.max("last_modify_time").alias("l_modify"),
        F.max("next_level").alias("l_next"),
        F.min(F.struct("max_free", "min_free", "operator")).alias("l_least"),
        F.lit(True).alias("l_matched"))
    joined = by_vip.join(broadcast_if_bounded(levels, *vip_bound), ["vip_id", "dn"], "left")
    least = F.when(F.col("l_matched"), F.struct(
        "vip_id", F.col("l_least.max_free").alias("max_free"), F.col("l_least.min_free").alias("min_free"),
        F.col("l_least.operator").alias("operator")))
    summary = joined.groupBy("uid", "dn").agg(
        F.sum("money").cast("decimal(20,4)").alias("paymoney"),
        F.max("l_level").alias("vip_level"),
        F.min("l_start").alias("vip_start_time"),
        F.max("l_end").alias("vip_end_time"),
        F.max("l_modify").alias("vip_last_modify_time"),
        F.max("l_next").alias("vip_next_level"),
        F.min(least).alias("least"))
    return summary.select("uid", "dn", "paymoney", "vip_level", "vip_start_time", "vip_end_time",
                          "vip_last_modify_time", "vip_next_level", F.col("least.vip_id").alias("vip_id"),
                          F.col("least.max_free").alias("vip_max_free"), F.col("least.min_free").alias("vip_min_free"),
                          F.col("least.operator").alias("vip_operator"))


def build_member_wide(members: DataFrame, regtypes: DataFrame, payments: DataFrame, ads: DataFrame,
                      websites: DataFrame, vip_levels: DataFrame, dt: str, bounds: dict) -> DataFrame:
    """The 41-column member wide table of day ``dt`` from parsed detail tables.

    ``bounds`` maps 'ad', 'site' and 'vip' to (rows, bytes) upper bounds of those
    dimensions (see ``member_bounds``); each is broadcast only under the limits.
    """
    # The profile's own paymoney text is superseded by the summed payments.
    day = members_of_day(members, dt).drop("paymoney")
    ad = broadcast_if_bounded(dedupe_by_key(ads.select("adid", "adname", "dn"), ["adid", "dn"])
                              .withColumnRenamed("adid", "ad_id"), *bounds["ad"])
    site = broadcast_if_bounded(dedupe_by_key(websites, ["siteid", "dn"]).select(
        F.col("siteid").alias("websiteid"), "dn", F.col("siteid"), "sitename", "siteurl",
        F.col("delete").alias("site_delete"), F.col("createtime").alias("site_createtime"),
        F.col("creator").alias("site_creator")), *bounds["site"])
    # Registrations and payments are aggregated before they meet the day's members:
    # partial aggregation collapses a hot member map-side, before any shuffle, which
    # filtering the raw rows by the day's keys first would not.
    wide = (day
            .join(first_registration(regtypes), ["uid", "dn"], "left")
            .join(payment_summary(payments, vip_levels, bounds["vip"]), ["uid", "dn"], "left")
            .join(ad, ["ad_id", "dn"], "left")
            .join(site, ["websiteid", "dn"], "left"))
    return wide.select(*WIDE_COLUMNS)


def member_bounds(spark: SparkSession, root) -> dict[str, tuple[int, int]]:
    """Size bounds of the member dimensions, from one scan of the dump sizes."""
    sizes = sources.dump_sizes(spark, getattr(root, "raw_root", root))
    return {"ad": dump_bound(spark, root, "baseadlog.log", sizes),
            "site": dump_bound(spark, root, "baswewebsite.log", sizes),
            "vip": dump_bound(spark, root, "pcenterMemViplevel.log", sizes)}


def daily_deltas(payments: DataFrame, vip_levels: DataFrame, vip_bound: tuple[int, int]) -> DataFrame:
    """Per (uid, dn, dt): that day's payment total and highest VIP level (text order).

    Payments inner-join VIP levels on (vip_id, dn); a payment matching k levels counts k times.
    Payments whose ``dt`` is not a day have no place in a history and are left out.
    """
    levels = broadcast_if_bounded(vip_levels.select("vip_id", "dn", "vip_level"), *vip_bound)
    matched = payments.join(levels, ["vip_id", "dn"], "inner")
    return (matched.groupBy("uid", "dn", "dt")
            .agg(F.sum(F.col("paymoney").try_cast("decimal(20,4)")).cast("decimal(20,4)").alias("paymoney"),
                 F.max("vip_level").alias("vip_level"))
            .withColumn("start_time", F.date_format(F.try_to_timestamp("dt", F.lit("yyyyMMdd")), "yyyy-MM-dd"))
            .where(F.col("start_time").isNotNull()))


# Queries --------------------------------------------------------------------------------

def member_wide(spark: SparkSession, root: str, dt: str | None = None) -> DataFrame:
    """Daily member wide table: each member of the day with registration, ad, site, payments and VIP."""
    members = detail(spark, root, "member")
    dt = dt or latest_day(members)
    return build_member_wide(members, detail(spark, root, "member_regtype"), detail(spark, root, "pcentermempaymoney"),
                             detail(spark, root, "base_ad"), detail(spark, root, "base_website"),
                             detail(spark, root, "vip_level"), dt, member_bounds(spark, root))


def member_pay_daily_delta(spark: SparkSession, root: str, dt: str | None = None) -> DataFrame:
    """The day's payment total and highest VIP level per member, as a history row opened that day."""
    payments = detail(spark, root, "pcentermempaymoney")
    dt = dt or latest_day(payments)
    deltas = daily_deltas(day_of(payments, dt), detail(spark, root, "vip_level"),
                          dump_bound(spark, root, "pcenterMemViplevel.log"))
    return deltas.select("uid", "paymoney", "vip_level", "start_time", F.lit(OPEN_END).alias("end_time"), "dn")


def member_pay_history(spark: SparkSession, root: str) -> DataFrame:
    """Payment history with validity intervals, every day applied in order (one window pass)."""
    deltas = daily_deltas(detail(spark, root, "pcentermempaymoney"), detail(spark, root, "vip_level"),
                          dump_bound(spark, root, "pcenterMemViplevel.log"))
    return backfill_history(deltas.select("uid", "dn", "start_time", "paymoney", "vip_level"), ["uid", "dn"])


def _count_by(spark: SparkSession, root: str, column: str, dt: str | None) -> DataFrame:
    wide = member_wide(spark, root, dt)
    return wide.groupBy(column, "dt", "dn").agg(F.count(F.lit(1)).alias("num")).select(column, "num", "dt", "dn")


def members_by_regurl(spark: SparkSession, root: str, dt: str | None = None) -> DataFrame:
    """Members of the day per registration URL and tenant."""
    return _count_by(spark, root, "appregurl", dt)


def members_by_site(spark: SparkSession, root: str, dt: str | None = None) -> DataFrame:
    """Members of the day per site name and tenant."""
    return _count_by(spark, root, "sitename", dt)


def members_by_source(spark: SparkSession, root: str, dt: str | None = None) -> DataFrame:
    """Members of the day per registration source name and tenant."""
    return _count_by(spark, root, "regsourcename", dt)


def members_by_ad(spark: SparkSession, root: str, dt: str | None = None) -> DataFrame:
    """Members of the day per ad name and tenant."""
    return _count_by(spark, root, "adname", dt)


def members_by_level(spark: SparkSession, root: str, dt: str | None = None) -> DataFrame:
    """Members of the day per member level and tenant."""
    return _count_by(spark, root, "memberlevel", dt)


def members_by_vip(spark: SparkSession, root: str, dt: str | None = None) -> DataFrame:
    """Members of the day per VIP level and tenant."""
    return _count_by(spark, root, "vip_level", dt)


def top_payers(wide: DataFrame, n: int = 3) -> DataFrame:
    """Per (dn, memberlevel), the ``n`` members who paid most (NULL money last, then uid)."""
    rank = Window.partitionBy("dn", "memberlevel").orderBy(F.col("paymoney").desc_nulls_last(), F.col("uid").asc())
    ranked = wide.withColumn("rownum", F.row_number().over(rank)).where(F.col("rownum") <= n)
    return ranked.select("uid", "memberlevel", "register", "appregurl", "regsourcename", "adname", "sitename",
                         "vip_level", "paymoney", F.col("rownum").cast("int"), "dt", "dn")


def top3_payers_by_level(spark: SparkSession, root: str, dt: str | None = None) -> DataFrame:
    """Per tenant and member level, the three members of the day who paid most."""
    return top_payers(member_wide(spark, root, dt), 3)
