"""Removal of long repeated passages by prefix-free parsing.

Every byte that lies in a string of ``LENGTH`` bytes found at more than one place is removed.

A rolling hash cuts the texts into phrases: the trigger of a start position is the smallest
hash of a short string within the next ``LENGTH`` bytes, and a phrase is a run of starts with
the same trigger, together with the bytes their strings reach. So equal strings always lie in
phrases with equal triggers, and each string lies in one phrase. The corpus becomes a parse
(phrase occurrences) and a dictionary (distinct phrases), which is small for repetitive text:

- a phrase that occurs twice is repeated as a whole, known from the parse alone;
- strings shared by different phrases are found in the dictionary, by sorting its suffixes to
  a depth of ``LENGTH`` bytes. Only phrases whose trigger another phrase has are spelled out.

Both together give what sorting every suffix of the corpus would give, as marks on phrases
that are joined back to their occurrences.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lessonlake.llm.common import RollingHash, documents, text_chunks
from lessonlake.operators.workspace import Workspace

LENGTH = 200
TRIGGER = 32
BUCKET = 6_000  # phrases whose suffixes are sorted together, about
# Phrases of one trigger from which its strings are compared by hash over many tasks.
MANY = 2_000
CHUNK = 1 << 21  # bytes of such phrases that are hashed at once, about
SLICE = 1 << 20  # strings compared in one of those tasks, about

PARSE = "id long, version long, start int, count int, trigger long, phrase long, periodic boolean"


# Parsing -------------------------------------------------------------------------------------

def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` consecutive values, from running minima of blocks."""
    padded = np.concatenate([values, np.full(-len(values) % width, np.iinfo(np.uint64).max, np.uint64)])
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return np.minimum(behind[:count], ahead[width - 1:width - 1 + count])


def parse(offsets: np.ndarray, data: np.ndarray) -> dict[str, np.ndarray]:
    """Phrases of the texts in a buffer.

    ``text`` is the number of the text, ``start`` the place in the buffer, ``count`` the starts
    in the run. ``periodic`` phrases hold their trigger twice, so they may repeat within
    themselves.
    """
    hashes, width = RollingHash(data), LENGTH - TRIGGER + 1
    whole = np.flatnonzero(np.diff(offsets) >= LENGTH)
    if not len(whole):
        return {name: np.empty(0, np.int64) for name in ("text", "start", "count", "trigger", "phrase", "periodic")}
    triggers = hashes.windows(TRIGGER)
    smallest = _sliding_minimum(triggers, width)
    first, last = offsets[whole], offsets[whole + 1] - LENGTH  # starts of each text, both included
    inside = np.zeros(len(data) + 1, np.int8)
    np.add.at(inside, first, 1)
    np.add.at(inside, last + 1, -1)
    new = np.concatenate([[True], smallest[1:] != smallest[:-1]])
    new[first] = True
    starts = np.flatnonzero(new & (np.cumsum(inside)[:len(smallest)] > 0))
    text = np.searchsorted(first, starts, "right") - 1
    ends = np.minimum(np.concatenate([starts[1:], [len(data)]]), last[text] + 1)
    reach = ends - starts + width - 1  # short strings under each phrase
    at = np.arange(reach.sum()) + np.repeat(starts - np.concatenate([[0], np.cumsum(reach)[:-1]]), reach)
    found = np.add.reduceat(triggers[at] == np.repeat(smallest[starts], reach), np.concatenate([[0], np.cumsum(reach)[:-1]]),
                            dtype=np.int64)
    return {"text": whole[text], "start": starts, "count": ends - starts, "trigger": smallest[starts].view(np.int64),
            "phrase": hashes.of(starts, ends + LENGTH - 1).view(np.int64), "periodic": found > 1}


def _parse_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, versions = (batch.column(name).to_numpy() for name in ("id", "version"))
        for first, _, offsets, data in text_chunks(batch.column("text")):
            found = parse(offsets, data)
            text = found["text"]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[first + text]), pa.array(versions[first + text]),
                 pa.array((found["start"] - offsets[text]).astype(np.int32)), pa.array(found["count"].astype(np.int32)),
                 pa.array(found["trigger"]), pa.array(found["phrase"]), pa.array(found["periodic"].astype(bool))],
                ["id", "version", "start", "count", "trigger", "phrase", "periodic"])


# Dictionary ----------------------------------------------------------------------------------

def _spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bytes of the phrases that each text stands for."""
    for batch in batches:
        for text, phrases in zip(batch.column("text"), batch.column("phrases").to_pylist()):
            data = text.as_py().encode()
            content = [data[p["start"]:p["start"] + p["count"] + LENGTH - 1] for p in phrases]
            yield pa.RecordBatch.from_arrays(
                [*(pa.array([p[name] for p in phrases], pa.int64()) for name in ("trigger", "phrase", "variants")),
                 pa.array(content, pa.binary())], ["trigger", "phrase", "variants", "content"])


def _ranks(keys: np.ndarray) -> np.ndarray:
    return np.unique(keys, return_inverse=True)[1].astype(np.uint64)


def suffix_ranks(data: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Rank of each suffix by its first ``length`` bytes; equal strings have equal ranks.

    Prefix doubling: ranks by 8 bytes give ranks by 16, and so on; two overlapping halves give
    the last step. Suffixes shorter than ``length`` have no meaningful rank.
    """
    padded = np.concatenate([data, np.zeros(length, np.uint8)]).astype(np.uint64)
    keys = np.zeros(len(data), np.uint64)
    for k in range(8):
        keys = (keys << np.uint64(8)) | padded[k:k + len(data)]
    ranks, depth = _ranks(keys), 8
    while depth < length:
        step = min(depth, length - depth)
        later = np.concatenate([ranks[step:], np.zeros(min(step, len(ranks)), np.uint64)])
        ranks, depth = _ranks(ranks * np.uint64(len(data) + 1) + later), depth + step
    return ranks


def _places(sizes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Phrase number, place in it and place in the joined bytes of every string, for phrases of ``sizes`` bytes."""
    counts = sizes - LENGTH + 1
    row = np.repeat(np.arange(len(sizes)), counts)
    place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return row, place, (np.cumsum(sizes) - sizes)[row] + place


def _shared_strings(phrases: pd.DataFrame) -> pd.DataFrame:
    """Runs of starts (first, end) whose strings occur twice or more among ``phrases``."""
    ranks = suffix_ranks(np.frombuffer(b"".join(phrases["content"]), np.uint8))
    row, place, at = _places(phrases["content"].map(len).to_numpy())
    own = ranks[at].astype(np.int64)
    row, place = (x[np.bincount(own)[own] > 1] for x in (row, place))
    return _runs(phrases["trigger"].to_numpy()[row], phrases["phrase"].to_numpy()[row], row, place)


def _runs(trigger: np.ndarray, phrase: np.ndarray, row: np.ndarray, place: np.ndarray) -> pd.DataFrame:
    """Join neighbouring places of the same row to runs."""
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (place[1:] != place[:-1] + 1)
    last = np.concatenate([new[1:], [True]]) if len(row) else new
    return pd.DataFrame({"trigger": trigger[new], "phrase": phrase[new], "first": place[new], "end": place[last] + 1})


SLICES = "slice int, trigger array<long>, phrase array<long>, first array<long>, end array<long>, string array<long>"


def _slice_strings(slices: int) -> Callable:
    """Strings of phrases by hash, for triggers with too many phrases for one task.

    A chunk of phrases gives one row without a slice, the runs of starts whose strings it has
    twice or more, and one row per slice of the hashes. There every different string stands
    once, so a passage that very many phrases have does not fill the task of its slice.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(x.as_buffer()) for x in batch.column("content")], np.int64)
            cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // CHUNK, prepend=-1))
            for first, end in zip(cuts, [*cuts[1:], len(sizes)]):
                trigger, phrase = (batch.column(n).to_numpy()[first:end] for n in ("trigger", "phrase"))
                data = np.frombuffer(b"".join(batch.column("content")[first:end].to_pylist()), np.uint8)
                row, place, at = _places(sizes[first:end])
                strings, one, own, counts = np.unique(RollingHash(data).windows(LENGTH)[at], return_index=True,
                                                      return_inverse=True, return_counts=True)
                again = counts[own] > 1
                runs = _runs(trigger[row[again]], phrase[row[again]], row[again], place[again])
                rows = [(None, *(runs[c].to_numpy() for c in runs), np.empty(0, np.int64))]
                part = (strings % np.uint64(slices)).astype(np.int64)
                order = np.argsort(part, kind="stable")
                for own in np.split(order, np.flatnonzero(np.diff(part[order])) + 1):
                    here = one[own]
                    rows.append((int(part[own[0]]), trigger[row[here]], phrase[row[here]], place[here], place[here] + 1,
                                 strings[own].view(np.int64)))
                numbers, *lists = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(numbers, pa.int32()), *(pa.array(x, pa.list_(pa.int64())) for x in lists)],
                    ["slice", "trigger", "phrase", "first", "end", "string"])
    return run


def _shared_in_slice(rows: pd.DataFrame) -> pd.DataFrame:
    """Starts whose strings more than one row of a slice has."""
    strings = np.concatenate(list(rows["string"]))
    _, own, counts = np.unique(strings, return_inverse=True, return_counts=True)
    return pd.DataFrame({c: np.concatenate(list(rows[c]))[counts[own] > 1] for c in ("trigger", "phrase", "first", "end")})


def _shared_between_phrases(spelled: DataFrame, workspace: Workspace) -> DataFrame:
    """(trigger, phrase, first, end): runs of starts whose strings other phrases have too."""
    marks = "trigger long, phrase long, first long, end long"
    few = spelled.where(F.col("variants") <= MANY)
    buckets = max(1, few.count() // BUCKET)
    sorted_marks = few.groupBy(F.pmod(F.xxhash64("trigger"), F.lit(buckets)).alias("bucket")).applyInPandas(
        _shared_strings, marks)
    many = spelled.where(F.col("variants") > MANY)
    size = many.agg(F.sum(F.octet_length("content") - (LENGTH - 1))).first()[0]
    if size is None:
        return sorted_marks
    strings = workspace.store(many.select("trigger", "phrase", "content").mapInArrow(
        _slice_strings(size // SLICE + 1), SLICES), "strings")
    in_chunks = strings.where("slice is null").select(F.inline(F.arrays_zip("trigger", "phrase", "first", "end")))
    between = strings.where("slice is not null").groupBy("slice").applyInPandas(_shared_in_slice, marks)
    # Starts that follow each other in a phrase form one run, whatever slices their strings are in.
    run = F.col("first") - F.row_number().over(Window.partitionBy("trigger", "phrase").orderBy("first"))
    return sorted_marks.union(in_chunks).union(between.withColumn("run", run).groupBy("trigger", "phrase", "run").agg(
        F.min("first").alias("first"), F.max("end").alias("end")).drop("run"))


# Removal -------------------------------------------------------------------------------------

def covered_runs(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Maximal runs of bytes under overlapping or touching spans (first, end)."""
    runs: list[tuple[int, int]] = []
    for first, end in sorted(spans):
        if runs and first <= runs[-1][1]:
            runs[-1] = runs[-1][0], max(end, runs[-1][1])
        else:
            runs.append((first, end))
    return runs


def _remove(names: list[str]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, sizes, removed, counts, digests = [], [], [], [], []
            for text, spans in zip(batch.column("text"), batch.column("__spans").to_pylist()):
                data = (text.as_py() or "").encode()
                runs = covered_runs([(s["first"], s["end"]) for s in spans or []])
                edges = [0, *(x for pair in runs for x in pair), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
                texts.append(kept.decode(errors="ignore"))
                sizes.append(len(data))
                removed.append(len(data) - len(kept))
                counts.append(len(runs))
                digests.append(hashlib.sha256(kept).hexdigest())
            columns = [pa.array(texts, pa.string()) if name == "text" else batch.column(name) for name in names]
            yield pa.RecordBatch.from_arrays(
                [*columns, *(pa.array(x, pa.int64()) for x in (sizes, removed, counts)), pa.array(digests, pa.string())],
                [*names, "n_bytes", "n_removed", "n_spans", "kept_sha256"])
    return run


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``, plus n_bytes, n_removed, n_spans, kept_sha256.

    All copies of a passage go, the first one too; matches never cross documents, and are
    judged on the input. The counts and the digest are about bytes; where a cut leaves part of
    a character, ``text`` lacks that character. A NULL text counts as empty. Rows that repeat
    an id, or a whole row, are separate documents. Columns of ``docs`` named like the added
    ones are replaced.
    """
    workspace = Workspace(docs.sparkSession, "repeated-passages")
    docs = docs.drop("n_bytes", "n_removed", "n_spans", "kept_sha256")
    keys = [F.coalesce("doc_id", F.lit(0)).cast("long").alias("id"), F.xxhash64("text").alias("version")]
    texts = docs.select(*keys, F.coalesce("text", F.lit("")).alias("text"))
    parsed = workspace.store(texts.mapInArrow(_parse_texts, PARSE), "parse")
    triggers = workspace.store(parsed.groupBy("trigger").agg(
        F.count(F.lit(1)).alias("n"), F.max("periodic").alias("any")).where("n > 1 or any").select("trigger"), "triggers")
    candidates = workspace.store(parsed.join(triggers, "trigger"), "candidates")
    workspace.drop("parse")
    entries = workspace.store(candidates.groupBy("trigger", "phrase").agg(
        F.count(F.lit(1)).alias("n"), F.max("periodic").alias("periodic"), F.max("count").alias("count"),
        F.min(F.struct("id", "version", "start")).alias("at")), "entries")
    variants = workspace.store(entries.groupBy("trigger").agg(
        F.count(F.lit(1)).alias("variants"), F.max("periodic").alias("any")).where("variants > 1 or any").drop("any"),
        "variants")
    standing = entries.join(variants, "trigger").select("at.*", "count", "trigger", "phrase", "variants").groupBy(
        "id", "version").agg(F.collect_list(F.struct("trigger", "phrase", "variants", "start", "count")).alias("phrases"))
    spelled = workspace.store(texts.join(standing, ["id", "version"]).select("text", "phrases").mapInArrow(
        _spell, "trigger long, phrase long, variants long, content binary"), "spelled")
    once = entries.where("n = 1").select("trigger", "phrase")
    marks = workspace.store(
        entries.where("n > 1").select("trigger", "phrase", F.lit(0).cast("long").alias("first"),
                                      F.col("count").cast("long").alias("end"))
        .union(_shared_between_phrases(spelled, workspace).join(once, ["trigger", "phrase"])), "marks")
    spans = candidates.join(marks, ["trigger", "phrase"]).groupBy(
        F.col("id").alias("__id"), F.col("version").alias("__version")).agg(F.collect_list(F.struct(
            (F.col("start") + F.col("first")).alias("first"),
            (F.col("start") + F.col("end") + (LENGTH - 1)).alias("end"))).alias("__spans"))
    keyed = docs.select("*", keys[0].alias("__id"), keys[1].alias("__version")).join(
        spans, ["__id", "__version"], "left").drop("__id", "__version")
    added = StructType.fromDDL("n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    return keyed.mapInArrow(_remove(docs.columns), StructType([*docs.schema, *added]))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Bytes removed from every document and the digest of what remains."""
    return remove_repeats(documents(spark, root).select("doc_id", "text")).drop("text")
