"""Byte-level BPE: whole texts to token ids and back, with a local rank file."""

from __future__ import annotations

import base64
import functools
import hashlib
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from lessonlake.llm.common import documents, tokenizer_file

# Split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Longer texts are encoded in parts of about this many characters.
PART = 100_000
# A blank between two non-blank characters: the pattern always starts a new match there.
_SAFE = re.compile(r"(?<=\S) (?=\S)")


@functools.lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The encoding of a rank file's content (one base64 token and its rank per line)."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("local", pat_str=PATTERN, special_tokens={},
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


def parts(text: str, size: int = PART) -> Iterator[str]:
    """``text`` cut at safe boundaries, so that encoding the parts gives the ids of the whole."""
    start = 0
    while len(text) - start > size:
        cut = _SAFE.search(text, start + size)
        if cut is None:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def encode(coder: tiktoken.Encoding, text: str) -> np.ndarray:
    """Ids of the whole text as little-endian unsigned 32-bit integers."""
    return np.concatenate([np.asarray(coder.encode_ordinary(part), "<u4") for part in parts(text)])


def encode_texts(docs: DataFrame, rank_file: str, keep_ids: bool = False) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_tokens, ids_sha256, decoded_sha256.

    ``keep_ids`` adds the ids themselves (``ids`` array<long>). Special-token strings are
    ordinary text. A NULL text is encoded as the empty text, which has no tokens. The rank
    file is read once on the driver and sent to the tasks.
    """
    with open(rank_file, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    return docs.select("doc_id", "text").mapInArrow(
        _encoder(ranks, keep_ids), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
        + ", ids array<long>" * keep_ids)


def _encoder(ranks, keep_ids: bool) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoding(ranks.value)
        for batch in batches:
            counts, digests, decoded, kept = [], [], [], []
            for text in batch.column("text"):
                ids = encode(coder, text.as_py() or "")
                counts.append(len(ids))
                digests.append(hashlib.sha256(ids.tobytes()).hexdigest())
                decoded.append(hashlib.sha256(coder.decode_bytes(ids.tolist())).hexdigest())
                if keep_ids:
                    kept.append(ids.astype(np.int64))
            columns = [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(digests, pa.string()),
                       pa.array(decoded, pa.string())]
            names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
            if keep_ids:
                columns, names = [*columns, pa.array(kept, pa.list_(pa.int64()))], [*names, "ids"]
            yield pa.RecordBatch.from_arrays(columns, names)
    return run


def byte_bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token count, digest of the ids and digest of the decoded bytes of every document."""
    return encode_texts(documents(spark, root), tokenizer_file("byte_bpe_50k.tiktoken"))
