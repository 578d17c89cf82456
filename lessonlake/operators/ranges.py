"""Range lookup: attach to each point the row of the (disjoint) range containing it.

Spark has no range join; a plain ``between`` condition plans a nested loop. The
lookup is rewritten as an equi-join on a coarse bucket: each range is copied
once per bucket it overlaps (``point >> bits``), each point gets its own bucket,
and the exact ``between`` test runs only within the matching bucket. A range
covering N buckets costs N copies, bounded by 2**(32 - bits) for IPv4, and the
copied range table is measured before it is broadcast. Points are never
shuffled when the ranges are broadcast, so a hot range does not skew anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lessonlake.operators.joins import broadcast_if_small


def bucketed_ranges(ranges: DataFrame, start: str, end: str, bits: int) -> DataFrame:
    """One row per (range, bucket it overlaps), with the bucket in column ``_bucket``."""
    return ranges.withColumn(
        "_bucket", F.explode(F.sequence(F.shiftright(F.col(start), bits), F.shiftright(F.col(end), bits))))


def range_lookup(points: DataFrame, point: str, ranges: DataFrame, start: str, end: str,
                 bits: int = 16) -> DataFrame:
    """``points`` LEFT JOIN ``ranges`` ON start <= point <= end (ranges disjoint, so at most one match).

    Range columns other than ``start``/``end`` are added to each point row; NULL when unmatched.
    """
    copies = broadcast_if_small(bucketed_ranges(ranges, start, end, bits).withColumnRenamed(start, "_lo")
                                .withColumnRenamed(end, "_hi"))
    keyed = points.withColumn("_pbucket", F.shiftright(F.col(point), bits))
    cond = (F.col("_pbucket") == F.col("_bucket")) & (F.col(point) >= F.col("_lo")) & (F.col(point) <= F.col("_hi"))
    return keyed.join(copies, cond, "left").drop("_pbucket", "_bucket", "_lo", "_hi")
