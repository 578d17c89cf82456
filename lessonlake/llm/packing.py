"""Best-fit packing of documents into fixed-length token sequences by length patterns.

Only the histogram of piece lengths decides the packing, so the plan costs the same for any
number of documents: patterns of up to three lengths that fill a sequence are enumerated,
their repeat counts fitted to the histogram by non-negative least squares and rounded, and
what is left goes wherever it fits best. The plan is a short table saying which pieces of a
length (by rank) go to which sequences; Spark joins it to the pieces.
"""

from __future__ import annotations

import bisect
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lessonlake.llm.common import documents, text_chunks, tokenizer_file
from lessonlake.llm.word_ids import TEXT_AT_ONCE, text_encoder
from lessonlake.operators.workspace import Workspace

CAPACITY = 2048
GRID = 512  # steps that a sequence is divided into while patterns are fitted
ROUNDS = 200
SEPARATOR = b"\0\0\0\0"  # id 0 ends every document
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, part long, nth long"


def _cutter(model, capacity: int) -> Callable:
    """Cut tokenised documents into pieces; number the pieces of each length within the task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, seen = text_encoder(model.value), TaskContext.get().partitionId(), defaultdict(int)
        names = [field.split()[0] for field in PIECES.split(", ")]
        types = [pa.int64(), pa.int32(), *[pa.int64()] * 5]
        for batch in batches:
            doc_ids, texts = batch.column("doc_id").to_pylist(), batch.column("text")
            for first, end, _, _ in text_chunks(texts, TEXT_AT_ONCE):
                rows = []
                some = [text or "" for text in texts[first:end].to_pylist()]
                for doc_id, ids in zip(doc_ids[first:end], encode(some)):
                    ids = memoryview(ids + SEPARATOR)
                    for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                        own = ids[at:at + 4 * capacity]
                        length = len(own) // 4
                        rows.append((doc_id, piece, at // 4, length, zlib.crc32(own), part, seen[length]))
                        seen[length] += 1
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
        pa.default_memory_pool().release_unused()  # the worker stays for later tasks
    return run


def fit_patterns(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Patterns of up to three grid sizes that fill the grid, and how often to use each.

    ``counts[s]`` is the number of pieces of grid size s. Repeat counts x >= 0 minimise
    |A x - counts|, where A has the sizes of each pattern, by multiplicative updates.
    """
    full = len(counts) - 1
    small, middle = np.meshgrid(np.arange(full + 1), np.arange(full + 1), indexing="ij")
    large = full - small - middle
    patterns = np.stack([small, middle, large], -1)[(small <= middle) & (middle <= large)]
    present = counts > 0
    present[0] = True  # size 0: the pattern has fewer pieces
    patterns = patterns[present[patterns].all(1)]
    wanted = counts.astype(float)
    wanted[0] = 0
    repeats = np.ones(len(patterns))

    def sizes_of(x: np.ndarray) -> np.ndarray:
        used = np.bincount(patterns.ravel(), np.repeat(x, 3), full + 1)
        used[0] = 0
        return used

    target = wanted[patterns].sum(1)
    for _ in range(ROUNDS):
        repeats *= target / np.maximum(sizes_of(repeats)[patterns].sum(1), 1e-9)
    return patterns, np.rint(repeats).astype(np.int64)


def plan_packing(histogram: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Rows (length, first rank, count, first sequence, offset) that place every piece.

    Pieces of ``length`` with ranks first .. first + count - 1 go to as many consecutive
    sequences, all at ``offset``. The number of rows depends on the lengths, not the pieces.
    """
    left, ranks, plan, sequences = dict(histogram), defaultdict(int), [], 0
    open_gaps: list[int] = []  # sorted
    groups: dict[int, list[tuple[int, int]]] = defaultdict(list)  # gap -> (first sequence, count)

    def place(length: int, count: int, sequence: int, offset: int) -> None:
        plan.append((length, ranks[length], count, sequence, offset))
        ranks[length] += count
        left[length] -= count

    def leave(gap: int, sequence: int, count: int) -> None:
        if gap and count:
            if not groups[gap]:
                bisect.insort(open_gaps, gap)
            groups[gap].append((sequence, count))

    step = -(-capacity // GRID)
    by_size = defaultdict(list)
    for length in sorted(histogram):
        by_size[-(-length // step)].append(length)
    counts = np.zeros(-(-capacity // step) + 1, np.int64)
    for size, lengths in by_size.items():
        counts[size] = sum(histogram[length] for length in lengths)
    patterns, repeats = fit_patterns(counts)
    for k in np.argsort(-repeats, kind="stable"):
        wanted = int(repeats[k])
        if not wanted:
            break
        sizes = [int(s) for s in patterns[k] if s]
        while wanted:
            # The longest lengths of each size first; a size used twice takes from one length.
            chosen = [next((n for n in reversed(by_size[s]) if left[n] >= sizes.count(s)), None) for s in sizes]
            if None in chosen:
                break
            count = min(wanted, *(left[n] // chosen.count(n) for n in chosen))
            offset = 0
            for length in chosen:
                place(length, count, sequences, offset)
                offset += length
            leave(capacity - offset, sequences, count)
            sequences, wanted = sequences + count, wanted - count

    for length in sorted(left, reverse=True):
        while left[length]:
            at = bisect.bisect_left(open_gaps, length)
            if at < len(open_gaps):
                gap = open_gaps[at]
                sequence, count = groups[gap].pop()
                if not groups[gap]:
                    open_gaps.pop(at)
            else:
                gap, sequence, count = capacity, sequences, -(-left[length] // (capacity // length))
                sequences += count
            each = gap // length  # as many as fit: the gap left by one is the best fit for the next
            used = min(count, max(1, left[length] // each))
            each = min(each, left[length] // used)
            for k in range(each):
                place(length, used, sequence, capacity - gap + k * length)
            leave(gap - each * length, sequence, used)
            leave(gap, sequence + used, count - used) if gap < capacity else None
            if gap == capacity and count > used:
                sequences -= count - used  # not opened after all
    return plan


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Pieces of all ``docs`` (doc_id, text) and their places.

    Columns: doc_id, piece, start, length, ids_crc32, sequence_id, offset. A NULL or empty text
    is one piece with only the end id. Only a document longer than ``capacity`` is cut.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, "rb") as file:
        model = spark.sparkContext.broadcast(file.read())
    pieces = Workspace(spark, "packing").store(
        docs.select("doc_id", "text").mapInArrow(_cutter(model, capacity), PIECES), "pieces")
    per_part = pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n"))
    histogram = {r["length"]: r["n"] for r in per_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = spark.createDataFrame(plan_packing(histogram, capacity) if histogram else [],
                                 "length long, first long, count long, sequence long, offset long")
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = per_part.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(before, ["part", "length"]).withColumn("rank", F.col("before") + F.col("nth"))
    rule = F.broadcast(plan.withColumnRenamed("length", "of_length"))  # as long as there are patterns, at most
    placed = ranked.join(rule, (F.col("length") == F.col("of_length")) & (F.col("rank") >= F.col("first"))
                         & (F.col("rank") < F.col("first") + F.col("count")))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32",
                         (F.col("sequence") + F.col("rank") - F.col("first")).alias("sequence_id"), "offset")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pieces with the sequence and offset of each."""
    return pack(documents(spark, root), tokenizer_file("word_bpe_49k.json"))
