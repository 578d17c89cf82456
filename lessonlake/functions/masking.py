"""Masks for personal data in member profiles.

A masked value never contains the raw text beyond the kept characters; when a
value is too short to mask safely the result is NULL rather than the raw value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def mask_name(name: Column) -> Column:
    """First character (a Unicode code point) followed by 'xx'; NULL when absent or empty."""
    return F.when(F.length(name) > 0, F.concat(F.substring(name, 1, 1), F.lit("xx")))


def mask_password(password: Column) -> Column:
    """Six asterisks whenever a password is present; NULL when absent."""
    return F.when(password.isNotNull(), F.lit("******"))


def mask_phone(phone: Column) -> Column:
    """First 3 characters, five asterisks, then characters 8 to 11; NULL under 11 characters."""
    return F.when(
        F.length(phone) >= 11,
        F.concat(F.substring(phone, 1, 3), F.lit("*****"), F.substring(phone, 8, 4)),
    )
