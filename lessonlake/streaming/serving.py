"""Serving tables written from streaming micro-batches, idempotent per batch.

Plain Parquet has no atomic merge, and a table must never be overwritten while it
is read, so a serving table is a folder of immutable pieces named by the batch
that wrote them:

- ``delta/batch=<id>``: the rows batch ``id`` changed (absolute values, one per key);
- ``snapshot/batch=<id>``: the whole table as of batch ``id``.

Upserting writes only the changed rows (cost proportional to the batch, not to
the table); every ``compact_every`` batches the table is compacted into a new
snapshot, so reads stay bounded. Reading takes the newest snapshot plus the
later deltas and keeps, per key, the row of the latest batch. Replaying batch
``id`` after a failure rewrites exactly the same pieces, so a replay changes
nothing and the stream checkpoint stays the single record of progress. Small
tables that are recomputed whole (a top-3 list, funnel rates) are written as
snapshots only (``replace``). A piece counts once its ``_SUCCESS`` marker exists.
Pieces that newer snapshots have replaced are removed by the run that wrote them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lessonlake.operators.writes import hadoop_path
from lessonlake.session import warehouse_root

COMPACT_EVERY = 20
SNAPSHOTS_KEPT = 3  # a reader may still be busy with an older one, and a replayed batch starts from one

_written: set[str] = set()  # pieces that this process wrote


def folders(spark: SparkSession, root: str, sink: str | None = None, checkpoint: str | None = None) -> tuple[str, str]:
    """(serving folder, checkpoint folder) of the stream jobs over ``root``, unless given."""
    base = warehouse_root(spark, root)
    return sink or f"{base}/serving", checkpoint or f"{base}/checkpoints"


def _write(df: DataFrame, path: str, part: str, batch_id: int) -> None:
    piece = f"{path}/{part}/batch={batch_id}"
    df.write.mode("overwrite").parquet(piece)
    _written.add(piece)


def _drop_old_pieces(spark: SparkSession, path: str) -> None:
    """Remove pieces older than the snapshots that readers may need, if this process wrote them."""
    oldest = _pieces(spark, f"{path}/snapshot")[-SNAPSHOTS_KEPT:][:1]
    for part in ("delta", "snapshot"):
        for batch in _pieces(spark, f"{path}/{part}"):
            piece = f"{path}/{part}/batch={batch}"
            if oldest and batch < oldest[0] and piece in _written:
                folder, fs = hadoop_path(spark, piece)
                fs.delete(folder, True)
                _written.discard(piece)


def _pieces(spark: SparkSession, folder: str) -> list[int]:
    hpath, fs = hadoop_path(spark, folder)
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if name.startswith("batch=") and fs.exists(status.getPath().suffix("/_SUCCESS")):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def versions(spark: SparkSession, path: str) -> list[int]:
    """Batch ids that wrote a piece (delta or snapshot) of the table at ``path``, ascending."""
    return sorted(set(_pieces(spark, f"{path}/delta")) | set(_pieces(spark, f"{path}/snapshot")))


def read_current(spark: SparkSession, path: str, schema: str, keys: list[str] | None = None,
                 before: int | None = None) -> DataFrame:
    """The table as of the newest batch (only batches older than ``before`` when given).

    ``keys`` are needed for upserted tables (to pick each key's latest row); a
    table written only by ``replace`` is its newest snapshot.
    """
    def usable(ids):
        return [i for i in ids if before is None or i < before]

    snapshots = usable(_pieces(spark, f"{path}/snapshot"))
    base_id = snapshots[-1] if snapshots else None
    deltas = [i for i in usable(_pieces(spark, f"{path}/delta")) if base_id is None or i > base_id]
    base = (spark.read.schema(schema).parquet(f"{path}/snapshot/batch={base_id}") if base_id is not None
            else spark.createDataFrame([], schema))
    if not deltas:
        return base
    if keys is None:
        raise ValueError(f"{path} has deltas; pass its key columns")
    columns = base.columns
    changed = (spark.read.schema(f"{schema}, batch int").option("basePath", f"{path}/delta")
               .parquet(*[f"{path}/delta/batch={i}" for i in deltas]))
    newest = Window.partitionBy(*keys).orderBy(F.col("batch").desc())
    latest = changed.withColumn("_n", F.row_number().over(newest)).where("_n = 1").select(*columns)
    return base.join(latest.select(*keys), keys, "left_anti").unionByName(latest)


def upsert(batch: DataFrame, path: str, keys: list[str], batch_id: int, schema: str,
           compact_every: int = COMPACT_EVERY) -> None:
    """Record the rows of ``batch`` (one per key) as the new values of their keys."""
    spark = batch.sparkSession
    _write(batch.select(*[F.col(c) for c in spark.createDataFrame([], schema).columns]), path, "delta", batch_id)
    if compact_every and batch_id % compact_every == 0:
        current = read_current(spark, path, schema, keys, before=batch_id + 1)
        _write(current, path, "snapshot", batch_id)
        _drop_old_pieces(spark, path)


def add_counts(previous: DataFrame, batch: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Running totals: FULL OUTER JOIN saved totals with a batch's counts and add them.

    For stateless pipelines that keep totals in a serving table instead of the
    state store: keys missing on either side count as 0.
    """
    joined = previous.withColumnRenamed(value, "_old").join(batch.withColumnRenamed(value, "_new"), keys, "full")
    total = F.coalesce(F.col("_old"), F.lit(0)) + F.coalesce(F.col("_new"), F.lit(0))
    return joined.select(*keys, total.cast("bigint").alias(value))


def replace(df: DataFrame, path: str, batch_id: int) -> None:
    """New snapshot = ``df`` (a small table recomputed whole, such as a top-3 list)."""
    _write(df, path, "snapshot", batch_id)
    _drop_old_pieces(df.sparkSession, path)
