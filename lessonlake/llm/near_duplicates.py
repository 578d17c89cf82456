"""Near duplicates: an exact similarity join on word n-grams with vertical partitioning.

Documents are sets of hashed 5-word shingles; two are linked when the Jaccard similarity of
their sets is at least 75 percent. The join cuts the global order of shingles into fragments:

1. The lowest third of the order is counted first. Linked sets share three quarters of their
   shingles, so a set with too few shared ones in this fragment has no partner at all. The
   other fragments are only built, and tested in the same way, for the sets that are left.
2. In the order (rarest first), linked sets also share one of their first few shingles. Sets
   that do, directly or through others, form a family; links never leave a family.
3. Within a family, overlaps are counted fragment by fragment in blocks of sets and summed
   per pair. Large families first compare every set with one hub; what the hub links is
   connected already, and only the sets it does not link are compared with all the others.

Equal sets are one node, so copies never multiply. Shingles too frequent for one task (found
by a sketch over all rows) are counted without being gathered.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lessonlake.llm.common import RollingHash, documents, ids_and_texts, mix, text_chunks
from lessonlake.operators.components import components
from lessonlake.operators.workspace import Workspace

WORDS = 5
PERCENT = 75
TOP = 1 << 63  # shingle numbers are below this
FIRST_FRAGMENT = TOP // 3
BLOCK = 256  # sets compared with each other at once
FRAGMENT = 8192  # shingles per fragment while overlaps are counted
FREQUENT = 2_000  # rows of one shingle that are no longer gathered in one task
MAX_FREQUENT = 1_000
MARKS = 1 << 26  # bits that mark the rows that a join keeps: 8 MB
PLACE_BITS = 51  # bits of a shingle in its place; the 12 above them are its level
OFTEN, LATE = (1 << 12) - 2, (1 << 12) - 1  # levels of frequent shingles, and of those beyond the fragment

_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_PLACES = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5,
                                  0x85EBCA77C2B2AE63)]


def _combine(words: np.ndarray, size: int) -> np.ndarray:
    """Number of each run of ``size`` word hashes."""
    count = len(words) - size + 1
    out = np.full(count, size, np.uint64)
    for k in range(size):
        out = mix(out + words[k:k + count] * _PLACES[k])
    return (out >> np.uint64(1)).astype(np.int64)


def shingle_sets(offsets: np.ndarray, data: np.ndarray) -> Iterator[np.ndarray]:
    """Sorted distinct shingle numbers of each text in a buffer of UTF-8 bytes.

    Letters A-Z are lower-cased; a text of one to four words is a single shingle; a text
    without words has none.
    """
    data = _LOWER[data]
    space = _SPACE[data]
    border = np.zeros(len(data) + 1, bool)
    border[offsets] = True
    starts = np.flatnonzero(~space & (border[:-1] | np.concatenate([[True], space[:-1]])))
    ends = np.flatnonzero(~space & (border[1:] | np.concatenate([space[1:], [True]]))) + 1
    words = RollingHash(data).of(starts, ends)
    cuts = np.searchsorted(starts, offsets)
    for first, end in zip(cuts[:-1], cuts[1:]):
        yield np.unique(_combine(words[first:end], min(WORDS, end - first))) if end > first else np.empty(0, np.int64)


def _most_lost(size: int) -> int:
    """Shingles that a set of ``size`` can have beyond those it shares with a linked set."""
    return size * (100 - PERCENT) // 100


def _node(shingles: np.ndarray) -> int:
    """Number of a set: equal sets, equal numbers."""
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, number and first fragment of each document's set (longer where its prefix is)."""
    for batch in batches:
        for first, end, offsets, data in text_chunks(batch.column("text")):
            sizes, nodes, lows, heads = [], [], [], []
            for shingles in shingle_sets(offsets, data):
                low = int(np.searchsorted(shingles, FIRST_FRAGMENT))
                sizes.append(len(shingles))
                nodes.append(_node(shingles) if len(shingles) else None)
                lows.append(low)
                heads.append(shingles[:max(low, _most_lost(len(shingles)) + 1)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id")[first:end], batch.column("text_hash")[first:end], pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
                 pa.array(lows, pa.int64()), pa.array(heads, pa.list_(pa.int64()))],
                ["doc_id", "text_hash", "n_shingles", "node", "n_low", "head"])


def _shared_shingles(heads: DataFrame, fragment_end: int) -> DataFrame:
    """(node, shared): places in the order, rarest first, of the shingles of each node's head that other nodes have too.

    A place is one number: the level (frequency, OFTEN or LATE), then bits of the shingle. It
    travels in fewer bytes than the parts would.
    """
    rows = heads.select("node", F.explode("head").alias("shingle"))
    top = rows.agg(F.expr(f"approx_top_k(shingle, {MAX_FREQUENT}, {20 * MAX_FREQUENT})").alias("top")).select(
        F.explode("top").alias("t")).where(F.col("t.count") >= FREQUENT)
    frequent = F.col("shingle").isin([r[0] for r in top.select("t.item").collect()])  # MAX_FREQUENT at most
    same = Window.partitionBy("shingle")
    others = rows.where(~frequent).select(
        "node", "shingle", F.count(F.lit(1)).over(same).alias("frequency"),
        (F.min("node").over(same) != F.max("node").over(same)).alias("shared")).where("shared").drop("shared")
    often = rows.where(frequent).select("node", "shingle", F.lit(TOP - 1).alias("frequency"))
    level = F.when(F.col("shingle") >= fragment_end, LATE).otherwise(F.least("frequency", F.lit(OFTEN)))
    place = F.shiftleft(level.cast("long"), PLACE_BITS) + F.col("shingle").bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
    return often.union(others).groupBy("node").agg(F.collect_set(place).alias("shared"))


def _families(heads: DataFrame, nodes: DataFrame, fragment_end: int, workspace: Workspace, name: str) -> DataFrame:
    """(node, root) for nodes that share one of their first shingles with another, directly or by way of others.

    ``heads`` has each node's shingles up to ``fragment_end`` and ``nodes`` their number, n_low. A
    node is out when more of them are its own than a linked set can have.
    """
    early = F.size(F.filter("shared", lambda place: place < LATE << PLACE_BITS))
    prefix = (F.floor(F.col("n_shingles") * (100 - PERCENT) / 100) + 1).cast("int")
    take = F.when(F.col("n_low") < prefix, F.size("shared")).otherwise((prefix - (F.col("n_low") - early)).cast("int"))
    first = workspace.store(
        nodes.join(_shared_shingles(heads, fragment_end), "node").withColumn("take", take).where("take > 0")
        .select("node", F.explode(F.slice(F.sort_array("shared"), F.lit(1), F.col("take"))).alias("shingle")), f"{name}-first")
    hubs = workspace.store(first.groupBy("shingle").agg(F.min("node").alias("hub"), F.max("node").alias("last"))
                           .where("hub != last").drop("last"), f"{name}-hubs")
    links = first.join(hubs, "shingle").where("node != hub").select(F.col("node").alias("a"), F.col("hub").alias("b"))
    return components(links.distinct(), workspace, name)


def _marked(rows: DataFrame, key: str, chosen: DataFrame) -> DataFrame:
    """``rows`` without most of those whose ``key`` is not in ``chosen`` (chosen).

    Keeps texts and sets that a join would drop anyway out of its shuffle. The marks are a table
    of bitmaps of 8 MB at most, whatever the corpus; with very many chosen keys more of the
    other rows pass, which costs time only.
    """
    def place(column: str):
        return F.pmod(F.xxhash64(column), F.lit(MARKS)) + 1

    marks = chosen.groupBy(F.bitmap_bucket_number(place("chosen")).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place("chosen"))).alias("marks"))
    bit = F.bitmap_bit_position(place(key))
    byte = F.conv(F.hex(F.substring("marks", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return rows.join(F.broadcast(marks), F.bitmap_bucket_number(place(key)) == F.col("bucket")).where(
        F.getbit(byte, (bit % 8).cast("int")) == 1).select(*rows.columns)


def _member_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole shingle sets of the documents that stand for a node."""
    for batch in batches:
        for first, end, offsets, data in text_chunks(batch.column("text"), 1 << 18):
            part = batch.slice(first, end - first)
            sets = list(shingle_sets(offsets, data))
            own = pa.array([node == _node(s) for node, s in zip(part.column("node").to_pylist(), sets)], pa.bool_())
            yield pa.RecordBatch.from_arrays(
                [part.column("node"), pa.array(sets, pa.list_(pa.int64()))], ["node", "shingles"]).filter(own)


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Shared shingles of every pair of a left and a right set.

    Partial overlaps are counted per fragment of the common order and summed per pair.
    """
    tokens = [np.concatenate(sets) for sets in (left, right)]
    owners = [np.repeat(np.arange(len(sets)), [len(s) for s in sets]) for sets in (left, right)]
    common = np.intersect1d(*tokens)
    total = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, len(common), FRAGMENT):
        fragment = common[start:start + FRAGMENT]
        sides = []
        for values, owner, sets in zip(tokens, owners, (left, right)):
            column = np.minimum(np.searchsorted(fragment, values), len(fragment) - 1)
            here = fragment[column] == values
            side = np.zeros((len(sets), len(fragment)), np.float32)
            side[owner[here], column[here]] = 1
            sides.append(side)
        total += sides[0] @ sides[1].T
    return total


def _links_between(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
    """Links that connect all linked nodes of two blocks: one to the smallest node of each component."""
    if left.empty or right.empty:
        return pd.DataFrame({"a": pd.Series(dtype="int64"), "b": pd.Series(dtype="int64")})
    shared = overlaps(list(left["shingles"]), list(right["shingles"])).astype(np.int64)
    sizes = left["shingles"].map(len).to_numpy()[:, None] + right["shingles"].map(len).to_numpy()[None, :]
    linked = 100 * shared >= PERCENT * (sizes - shared)
    nodes = [side["node"].to_numpy() for side in (left, right)]
    roots, before = [x.copy() for x in nodes], None
    while before is None or not (before == roots[0]).all():
        before = roots[0].copy()
        roots[1] = np.minimum(roots[1], np.where(linked, roots[0][:, None], TOP - 1).min(0))
        roots[0] = np.minimum(roots[0], np.where(linked, roots[1][None, :], TOP - 1).min(1))
    found = pd.DataFrame({"a": np.concatenate(nodes), "b": np.concatenate(roots)})
    return found[found["a"] != found["b"]].drop_duplicates()


def _links_within(families: pd.DataFrame) -> pd.DataFrame:
    return pd.concat([_links_between(own, own) for _, own in families.groupby("family")], ignore_index=True)


def _links(sets: DataFrame, workspace: Workspace) -> DataFrame:
    """Links (a, b) that connect all linked nodes of each family; not every link of a large family."""
    few = sets.where(F.col("members") <= BLOCK)
    bins = max(1, few.count() // BLOCK)
    within = few.groupBy(F.pmod(F.xxhash64("family"), F.lit(bins)).alias("bin")).applyInPandas(_links_within, "a long, b long")
    large = sets.where(F.col("members") > BLOCK).withColumn("blocks", F.ceil(F.col("members") / BLOCK).cast("int"))
    if large.isEmpty():
        return within
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))

    def compare(left: DataFrame, right: DataFrame) -> DataFrame:
        keys = ["family", "left_block", "right_block"]
        right = right.toDF(*right.columns)  # both sides come from one table: give this one columns of its own
        return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(_links_between, "a long, b long")

    to_hub = workspace.store(compare(
        large.where("node = family").select("*", F.lit(0).alias("left_block"), every.alias("right_block")),
        large.select("*", F.lit(0).alias("left_block"), block.cast("int").alias("right_block"))), "hub-links")
    alone = large.where("node != family").join(
        to_hub.select("a").union(to_hub.select("b")).distinct().withColumnRenamed("a", "node"), "node", "left_anti")
    others = compare(alone.select("*", block.cast("int").alias("left_block"), every.alias("right_block")),
                     large.select("*", every.alias("left_block"), block.cast("int").alias("right_block")))
    return within.union(to_hub).union(others)


def group_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id, component, text_hash.

    ``component`` numbers the components (NULL without shingles) and ``component_id`` is the smallest doc_id reachable by links, the row's own included. A NULL,
    empty or blank text has no shingles and is linked with nothing. Repeated ids are separate
    rows; a NULL id is only a component's id when the component has no other.
    """
    workspace = Workspace(docs.sparkSession, "near-duplicates")
    texts = ids_and_texts(docs)
    sketches = workspace.store(
        texts.mapInArrow(_sketch, "doc_id long, text_hash long, n_shingles long, node long, n_low long, head array<long>"),
        "sketches")
    nodes = workspace.store(sketches.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n_shingles"), F.max("n_low").alias("n_low")), "nodes")
    heads = sketches.where("node is not null").select("node", "head")
    possible = _families(heads, nodes, FIRST_FRAGMENT, workspace, "possible")
    stored = workspace.store(nodes.join(possible, "node").select(F.col("doc_id").alias("standing"), "node"), "members")
    ids = workspace.store(sketches.select("doc_id", "text_hash", "n_shingles", "node"), "ids")
    for name in ("sketches", "possible-first", "possible-hubs"):
        workspace.drop(name)
    marked = _marked(texts.select("doc_id", "text"), "doc_id", stored.select(F.col("standing").alias("chosen")))
    standing = marked.join(stored, marked["doc_id"].eqNullSafe(stored["standing"])).select("node", "text")
    whole = workspace.store(standing.mapInArrow(_member_sets, "node long, shingles array<long>"), "whole-sets")
    # The other fragments, for those left: the same test on whole sets tells a shared passage from a near copy.
    families = _families(whole.select("node", F.col("shingles").alias("head")), nodes.withColumn("n_low", F.col("n_shingles")),
                         TOP - 1, workspace, "families")
    sizes = families.groupBy("root").agg(F.count(F.lit(1)).alias("members"))
    related = _marked(whole, "node", families.select(F.col("node").alias("chosen")))
    sets = workspace.store(related.join(families.join(sizes, "root").withColumnRenamed("root", "family"), "node"), "sets")
    workspace.drop("whole-sets")
    linked = components(workspace.store(_links(sets, workspace), "links"), workspace, "linked")
    own = nodes.join(linked, "node", "left").select("node", "doc_id", F.coalesce("root", "node").alias("root"))
    smallest = own.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = workspace.store(own.join(smallest, "root").select("node", "component_id", "root"), "components")
    return ids.join(named, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.col("root").alias("component"), "text_hash")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the component of near duplicates it belongs to."""
    return group_near_duplicates(documents(spark, root))
