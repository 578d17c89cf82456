"""Decoding of small code sets found in the logs and topics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Registration source codes of the member registration log, as exact text.
REGSOURCE_NAMES = {"1": "PC", "2": "Mobile", "3": "App", "4": "WeChat"}

# Platform codes of the registration topic (field 2 of a message).
PLATFORM_NAMES = {"1": "pc", "2": "APP"}


def _decode(code: Column, names: dict[str, str], default: str) -> Column:
    expr = None
    for key, label in names.items():
        expr = (F.when(code == key, F.lit(label)) if expr is None else expr.when(code == key, F.lit(label)))
    return expr.otherwise(F.lit(default))


def regsource_name(code: Column) -> Column:
    """'1' PC, '2' Mobile, '3' App, '4' WeChat; anything else (NULL included) 'other'."""
    return _decode(code, REGSOURCE_NAMES, "other")


def platform_name(code: Column) -> Column:
    """'1' pc, '2' APP; any other code 'other'."""
    return _decode(code, PLATFORM_NAMES, "other")


def is_day(dt: Column) -> Column:
    """Whether a text is an existing day written as exactly eight digits; NULL for NULL."""
    return dt.rlike(r"\A[0-9]{8}\z") & F.try_to_timestamp(dt, F.lit("yyyyMMdd")).isNotNull()
