"""Which member accounts belong to one person, by the contact details that they share."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lessonlake.operators.components import components
from lessonlake.operators.workspace import Workspace
from lessonlake.plans.ingest import parse_lines, raw_lines
from lessonlake.plans.specs import SPECS

PHONE_LENGTH = 11


def contact_digests() -> Column:
    """Digests of a member row's email, phone and qq, NULL for those that link nothing.

    The digest includes the kind, so a phone never matches a qq. Raw details stay in the task
    that parses them: neither tables nor shuffles hold them.
    """
    def trimmed(name: str) -> Column:
        return F.regexp_replace(name, r"(?U)^\s+|\s+\z", "")

    phone = trimmed("phone")
    values = {"email": F.translate(trimmed("email"), string.ascii_uppercase, string.ascii_lowercase),
              "phone": F.when(F.length(phone) >= PHONE_LENGTH, phone), "qq": trimmed("qq")}
    return F.array(*[F.when(value != "", F.sha2(F.concat(F.lit(f"{kind}:"), value), 256)) for kind, value in values.items()])


def link_accounts(members: DataFrame) -> DataFrame:
    """One row per account of ``members`` (uid, dn, email, phone, qq) with the person it belongs to.

    A person is all accounts joined by a chain of shared details. Each account is linked with the
    smallest account of each of its details, so a detail that very many accounts share costs one
    link for each of them, not one for each pair.
    """
    workspace = Workspace(members.sparkSession, "member-identity")
    known = workspace.store(
        members.where("uid != 0 and dn is not null")
        .select(F.struct("uid", "dn").alias("account"), F.explode(contact_digests()).alias("detail")).distinct(), "details")
    used = known.where("detail is not null")
    shared = used.groupBy("detail").agg(F.min("account").alias("first"), F.max("account").alias("last")).where("first != last")
    links = used.join(shared, "detail").where("account != first").select(F.col("account").alias("a"), F.col("first").alias("b"))
    people = components(links.distinct(), workspace, "people")
    accounts = known.select("account").distinct().join(people.withColumnRenamed("node", "account"), "account", "left").select(
        "account", F.coalesce("root", "account").alias("person"))
    sizes = accounts.groupBy("person").agg(F.count(F.lit(1)).alias("accounts"))
    return accounts.join(sizes, "person").select(
        "account.uid", F.col("person.uid").alias("person_uid"), F.col("person.dn").alias("person_dn"), "accounts", "account.dn")


def member_identity(spark: SparkSession, root: str) -> DataFrame:
    """Every member account of all days with the person it belongs to, within and across tenants."""
    spec = SPECS["member"]
    return link_accounts(parse_lines(raw_lines(spark, root, spec), spec))
