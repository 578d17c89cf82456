"""Exact duplicates by content sort.

Normalised texts are range-partitioned by sampled splitters and sorted, so equal texts end up
next to each other; full comparisons of neighbours then find the runs of equal texts. The
splitters are cut from short keys (the head of the text, a hash of all of it, the id): they
stay small on the driver, and neither a common opening nor a huge group of copies can fill a
single partition. A run that was cut by a partition border is put together again through its
digest; there are at most two such pieces per partition.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lessonlake.llm.common import documents, ids_and_texts
from lessonlake.operators.workspace import Workspace

HEAD = 32  # characters of the text in a splitter
RUNS = ("doc_id long, text_hash long, text_sha256 string, size long, low long, high long, "
        "first boolean, last boolean, cut boolean")


def _lower(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lower-case the letters A-Z only."""
    for batch in batches:
        body = pc.ascii_lower(batch.column("text"))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_hash"), body],
                                         ["doc_id", "text_hash", "body"])


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mark the runs of equal neighbours in one sorted partition, with the size and id range of each."""
    names = [field.split()[0] for field in RUNS.split(", ")]
    body, ids, rows, first_run = None, [], [], True

    def close(cut: bool) -> None:
        digest = hashlib.sha256(body.encode()).hexdigest()
        known = [i for i, _ in ids if i is not None]
        low, high = (min(known), max(known)) if known else (None, None)
        rows.extend((*i, digest, len(ids), low, high, k == 0, k == len(ids) - 1, cut) for k, i in enumerate(ids))

    def batch_of(found: list) -> pa.RecordBatch:
        types = [pa.int64(), pa.int64(), pa.string(), *[pa.int64()] * 3, *[pa.bool_()] * 3]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names)

    for batch in batches:
        bodies = batch.column("body")
        if not len(bodies):
            continue
        same = [bodies[0].as_py() == body] + pc.equal(bodies[1:], bodies[:-1]).to_pylist()
        pairs = zip(batch.column("doc_id").to_pylist(), batch.column("text_hash").to_pylist())
        for k, (i, equal) in enumerate(zip(pairs, same)):
            if not equal:
                if ids:
                    close(first_run)
                    first_run = False
                body, ids = bodies[k].as_py(), []
            ids.append(i)
        if rows:
            yield batch_of(rows)
            rows.clear()
    if ids:
        close(True)
        yield batch_of(rows)


def group_duplicates(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, keep_id, group_size, kept, text_sha256, text_hash.

    Texts are equal when identical after lower-casing A-Z; a NULL text counts as empty. Of
    equal texts the row with the ``keep`` ("smallest" or "largest") doc_id stays. Of repeated
    rows with that same id exactly one stays; a NULL id only stays when its group has no other.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    bodies = ids_and_texts(docs).mapInArrow(_lower, "doc_id long, text_hash long, body string")
    order = F.col("doc_id").asc_nulls_last() if keep == "smallest" else F.col("doc_id").asc_nulls_first()
    keys = [F.substring("body", 1, HEAD), F.xxhash64("body")]
    placed = bodies.repartitionByRange(*keys, order).sortWithinPartitions(*keys, "body", order, "text_hash")
    runs = Workspace(docs.sparkSession, "exact-duplicates").store(placed.mapInArrow(_runs, RUNS), "runs")
    whole = runs.where(F.col("cut") & F.col("first")).groupBy("text_sha256").agg(
        F.sum("size").alias("all_size"), F.min("low").alias("all_low"), F.max("high").alias("all_high"))
    joined = runs.join(F.broadcast(whole), "text_sha256", "left")
    end, all_end, at_end = ("low", "all_low", "first") if keep == "smallest" else ("high", "all_high", "last")
    keep_id = F.coalesce(all_end, end)
    return joined.select("doc_id", keep_id.alias("keep_id"), F.coalesce("all_size", "size").alias("group_size"),
                         (F.col(at_end) & F.col("doc_id").eqNullSafe(keep_id)).alias("kept"), "text_sha256", "text_hash")


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its group of equal texts; the largest id of a group stays."""
    return group_duplicates(documents(spark, root), keep="largest")
