"""Column expressions that turn raw JSON-line text into typed values.

A raw line is accepted only if, ignoring surrounding white space, it is exactly
one JSON object. Spark's JSON readers stop after the first complete value and
ignore whatever follows, so the line is checked in two passes that together are
exact:

1. a strict parse of ``[line]`` as an array of objects (no single quotes, NaN or
   leading zeros) must give exactly one non-null object -- this is also the pass
   that extracts every wanted key as text, so each line is decoded once;
2. a token-skipping pass over ``[line,0]`` must count two elements, which rejects
   the one case the first pass lets through: text after the object that starts
   by closing the array (``{...}]...``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

# Strict JSON: Spark's reader is lenient by default.
STRICT_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
    "allowUnquotedFieldNames": "false",
    "allowBackslashEscapingAnyCharacter": "false",
}


def ends_after_one_value(line: Column) -> Column:
    """Cheap pre-check (no values built): ``[line,0]`` is an array of exactly two elements."""
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), line, F.lit(",0]"))) == 2, F.lit(False))


def string_schema(keys: list[str]) -> StructType:
    """All-text object schema: numbers and quoted numbers both arrive as their text."""
    return StructType([StructField(k, StringType()) for k in dict.fromkeys(keys)])


def parse_wrapped(line: Column, keys: list[str]) -> Column:
    """Strict parse of ``[line]`` as an array of objects holding the named keys as text."""
    return F.from_json(F.concat(F.lit("["), line, F.lit("]")), ArrayType(string_schema(keys)), STRICT_JSON_OPTIONS)


def single_object(parsed: Column) -> Column:
    """True when the wrapped parse holds exactly one (non-null) object."""
    return F.coalesce((F.size(parsed) == 1) & F.get(parsed, F.lit(0)).isNotNull(), F.lit(False))


def is_one_object(line: Column, parsed: Column) -> Column:
    """Exactly-one-object test, given ``parse_wrapped`` of the same line."""
    return ends_after_one_value(line) & single_object(parsed)


# Typed getters over the text of one key ------------------------------------------------

def int_key(text: Column) -> Column:
    """Integer id: JSON integer or quoted digits; absent/null -> 0; anything else NULL."""
    return (
        F.when(text.isNull(), F.lit(0).cast("bigint"))
        .when(text.rlike(r"^-?[0-9]+\z"), _try_cast(text, "bigint"))
        .otherwise(F.lit(None).cast("bigint"))
    )


def _try_cast(col: Column, type_name: str) -> Column:
    return col.try_cast(type_name)


def score(text: Column) -> Column:
    """Score as decimal(10,1), rounded half-up; absent or unparsable -> NULL."""
    return _try_cast(text, "decimal(10,1)")


def score_or_zero(text: Column) -> Column:
    """Score as decimal(10,1); absent or null -> 0.0, unparsable -> NULL."""
    return F.when(text.isNull(), F.lit(0).cast("decimal(10,1)")).otherwise(_try_cast(text, "decimal(10,1)"))


def money(text: Column) -> Column:
    """Money as decimal(20,4) from a number or numeric text; otherwise NULL."""
    return _try_cast(text, "decimal(20,4)")


def utc_time(text: Column) -> Column:
    """Timestamp from ``yyyy-MM-dd HH:mm:ss`` text read as UTC, whatever the session zone."""
    return F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit("yyyy-MM-dd HH:mm:ss Z"))
