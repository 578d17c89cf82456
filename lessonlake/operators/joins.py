"""Join operators: size-checked broadcast, salted skew join, IP range lookup.

Broadcasting is only safe for a side whose size is known to be small. Instead of
trusting optimizer estimates (which are guesses for JSON-derived tables), the
small side is measured once -- rows and bytes -- and broadcast only under the
limits; otherwise the join stays a shuffle join and AQE handles skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

# Upper bounds for broadcasting a measured side.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 64 * 1024 * 1024


def measure(df: DataFrame) -> tuple[int, int]:
    """(rows, approximate bytes) of a DataFrame, in one pass."""
    widths = [F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) for c in df.columns]
    width = widths[0] if len(widths) == 1 else sum(widths[1:], widths[0])
    row = df.agg(F.count(F.lit(1)).alias("n"), F.sum(width + F.lit(8 * len(widths))).alias("b")).first()
    return int(row["n"]), int(row["b"] or 0)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                       max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """``broadcast(df)`` when its measured size is under both limits, else ``df`` unchanged."""
    rows, size = measure(df)
    return F.broadcast(df) if rows <= max_rows and size <= max_bytes else df


def broadcast_if_bounded(df: DataFrame, rows_bound: int, bytes_bound: int, max_rows: int = BROADCAST_MAX_ROWS,
                         max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """``broadcast(df)`` when a proven upper bound of its size is under the limits (no job runs)."""
    return F.broadcast(df) if rows_bound <= max_rows and bytes_bound <= max_bytes else df


def broadcast_all_if_small(frames: dict[str, DataFrame], max_rows: int = BROADCAST_MAX_ROWS,
                           max_bytes: int = BROADCAST_MAX_BYTES) -> dict[str, DataFrame]:
    """``broadcast_if_small`` for several DataFrames, measured together in a single job."""
    parts = []
    for name, df in frames.items():
        widths = [F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) for c in df.columns]
        width = widths[0] if len(widths) == 1 else sum(widths[1:], widths[0])
        parts.append(df.agg(F.count(F.lit(1)).alias("n"), F.sum(width + F.lit(8 * len(widths))).alias("b"))
                     .select(F.lit(name).alias("name"), "n", "b"))
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    sizes = {r["name"]: (int(r["n"]), int(r["b"] or 0)) for r in union.collect()}
    return {name: (F.broadcast(df) if sizes[name][0] <= max_rows and sizes[name][1] <= max_bytes else df)
            for name, df in frames.items()}


def dedupe_by_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key: the least row, comparing the other columns in order (NULLs first).

    Dimension dumps may repeat lines; a lookup must not multiply the rows it enriches.
    """
    rest = [c for c in df.columns if c not in keys]
    if not rest:
        return df.dropDuplicates(keys)
    return df.groupBy(*keys).agg(F.min(F.struct(*rest)).alias("_r")).select(*keys, "_r.*")


def salted_left_join(left: DataFrame, right: DataFrame, on: list[str], salt_of: Column,
                     buckets: int) -> DataFrame:
    """``left`` LEFT JOIN ``right`` on ``on``, with hot keys spread over ``buckets`` salts.

    A key is hot when it holds more than 1/``buckets`` of the left rows, so at most
    ``buckets`` keys can be hot and their list is small by construction (found with
    one partially aggregated count). Left rows of a hot key get a salt from
    ``salt_of`` (a deterministic hash, so task retries agree); right rows of a hot
    key are copied once per salt; every other key keeps salt 0 and one copy. A hot
    key's rows are then joined by ``buckets`` tasks instead of one, and the copies
    cost ``buckets`` rows per hot key only. Rows and multiplicity equal the plain
    left join.
    """
    counts = left.groupBy(*on).agg(F.count(F.lit(1)).alias("_n"))
    # The total is observed while the most frequent keys are found: one pass over ``left``.
    seen = Observation()
    top = counts.observe(seen, F.sum("_n").alias("total")).orderBy(F.desc("_n")).limit(buckets).collect()
    total = seen.get["total"] if top else 0
    hot_keys = [tuple(row[c] for c in on) for row in top if row["_n"] * buckets > total]
    hot = F.broadcast(left.sparkSession.createDataFrame(hot_keys, counts.select(*on).schema).withColumn("_hot", F.lit(True)))
    salted_left = (left.join(hot, on, "left")
                   .withColumn("_salt", F.when(F.col("_hot"), F.pmod(salt_of, F.lit(buckets))).otherwise(F.lit(0)).cast("int"))
                   .drop("_hot"))
    copies = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))
    salted_right = right.join(hot, on, "left").withColumn("_salt", F.explode(copies)).drop("_hot")
    return salted_left.join(salted_right, on=on + ["_salt"], how="left").drop("_salt")
