"""Shared pieces of the text operators: table access, vectorised text hashing."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lessonlake.sources import read_table

# ASCII white space: the characters between words.
SPACES = " \t\n\v\f\r"


def documents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "documents")


def ids_and_texts(docs: DataFrame) -> DataFrame:
    """(doc_id, text, text_hash) with a NULL text as the empty text.

    The hash tells rows apart that repeat an id with another text.
    """
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_hash", F.xxhash64("text"))


def with_others_aside(docs: DataFrame) -> DataFrame:
    """(doc_id, text, __others): other columns in a struct, where no name can clash with those of an operator."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.lit(0).alias("__none"), *others).alias("__others"))


def others_back(columns: list[str]) -> list[Column]:
    """The named columns again, from rows made by ``with_others_aside``."""
    return [F.col(c) if c in ("doc_id", "text") else F.col(f"__others.`{c}`").alias(c) for c in columns]


def keep_rows(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``kept`` (doc_id, text_hash) names, one row for each."""
    keys = {"__id": F.coalesce("doc_id", F.lit(0)), "__known": F.col("doc_id").isNotNull()}
    named = kept.select(F.col("text_hash").alias("__hash"), *[c.alias(name) for name, c in keys.items()])
    keyed = docs.withColumns(keys | {"__hash": F.xxhash64(F.coalesce("text", F.lit("")))})
    on = ["__id", "__known", "__hash"]
    return keyed.join(named, on, "left_semi").dropDuplicates(on).select(*docs.columns)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


# Rolling hashes ------------------------------------------------------------------------------
#
# The hash of bytes [s, e) is sum(code[byte[i]] * BASE**(i - s)) modulo 2**64, mixed at the
# end. With the running sum P of code * BASE**i over a buffer it is (P[e] - P[s]) * BASE**-s,
# so every substring of a buffer is hashed by a few vector operations.

_MASK = (1 << 64) - 1
BASE = 0x9E3779B97F4A7C15
_CODES = np.random.default_rng(7).integers(0, 2**64, 256, dtype=np.uint64) | np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, count: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < count:
        known = np.full(max(count, 1 << 20), base & _MASK, np.uint64)
        known[0] = 1
        _powers[base] = known = np.multiply.accumulate(known)
    return known[:count]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


class RollingHash:
    """Hashes of any substrings of one byte buffer."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_CODES[data] * _powers_of(BASE, len(data)), out=self.sums[1:])
        self.inverse = _powers_of(pow(BASE, -1, 1 << 64), len(data) + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts] + (ends - starts).astype(np.uint64))

    def windows(self, width: int) -> np.ndarray:
        """Hash of every ``width`` consecutive bytes."""
        count = len(self.sums) - width
        return mix((self.sums[width:] - self.sums[:count]) * self.inverse[:count] + np.uint64(width))


def text_chunks(texts: pa.Array, limit: int = 1 << 19) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, offsets, bytes) of runs of whole texts of about ``limit`` bytes.

    Bounds the memory of vectorised work; a single longer text is a run of its own.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    if not len(texts):
        return
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        end = min(end, len(texts))
        yield first, end, offsets[first:end + 1] - offsets[first], data[offsets[first]:offsets[end]]
        first = end
