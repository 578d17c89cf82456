"""Byte-level BPE as a stream: ids leave as soon as no later text can change them.

A merge is decided by what follows it only through a chain of ever earlier merges, so the merge
list itself tells how many bytes ahead can matter: its lookahead. A window of bytes is merged,
the tokens further than the lookahead from its end are final, and the next window starts behind
them. Memory stays constant however long a stretch of text without a break is. Decoding is a
state machine that keeps the unfinished bytes of a character between ids.
"""

from __future__ import annotations

import codecs
import functools
import hashlib
import json
import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lessonlake.llm.common import documents, text_chunks, tokenizer_file
from lessonlake.llm.token_ids import PART, PATTERN, parts

WINDOW = 128  # bytes merged at once beyond the lookahead
PIECES_KEPT = 500_000  # short pieces whose ids a Python worker remembers
SHORT = 64  # characters of a short piece


def _byte_names() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class MergeList:
    """Merges of a byte-level BPE vocabulary, and how far ahead they can look."""

    def __init__(self, model: dict):
        names, ids = _byte_names(), model["vocab"]
        self.bytes_of = {i: bytes(names[c] for c in token) for token, i in ids.items()}
        self.first = [0] * 256
        for token, i in ids.items():
            if len(token) == 1:
                self.first[names[token]] = i
        pairs = [tuple(pair.split(" ") if isinstance(pair, str) else pair) for pair in model["merges"]]
        self.ranks = {(ids[a], ids[b]): rank for rank, (a, b) in enumerate(pairs)}
        self.merged = [ids[a + b] for a, b in pairs]
        self.lookahead = self._lookahead()
        # The same as arrays, for many runs at once.
        self.size = len(ids)
        keys = np.array([a * self.size + b for a, b in self.ranks], np.int64)
        self.order = np.argsort(keys)
        self.keys = keys[self.order]

    def _lookahead(self) -> int:
        """Upper bound of the bytes behind a token that can still change it.

        Compare two texts that start alike. After all merges of some rank, take the first token
        boundary that only one of them has. A later merge can move it to the left only by a pair
        whose right part reaches it, so it moves by that part's length at most. The left part of
        the merge that removed the boundary must then have been the last token before it: either
        the right part itself, or the end of it before its own last merge. If instead the right
        part spans the boundary, then the merge that removed it lies inside that part.
        """
        size = {i: len(b) for i, b in self.bytes_of.items()}
        as_left = dict.fromkeys(size, 0)  # farthest reach of merges so far that have this left part
        at_end = dict.fromkeys(size, 0)  # the same for the tokens that once ended this one
        inside = dict.fromkeys(size, 0)  # reach of merges within this token, from its start
        for (left, right), new in zip(self.ranks, self.merged):
            at_end[new] = max(at_end[right], as_left[right])
            reach = max(size[right] + at_end[new], inside[right])
            inside[new] = max(inside[left], size[left] + reach, size[left] + inside[right])
            as_left[left] = max(as_left[left], reach)
        return max(as_left.values())

    def merge(self, data: bytes) -> list[int]:
        """Ids of a short run of bytes: the earliest merge first, from left to right."""
        tokens, rank_of, none = [self.first[b] for b in data], self.ranks.get, len(self.merged)
        ranks = [rank_of(pair, none) for pair in zip(tokens, tokens[1:])]
        while ranks and (best := min(ranks)) < none:
            at = ranks.index(best)
            tokens[at:at + 2] = [self.merged[best]]
            del ranks[at]
            if at:
                ranks[at - 1] = rank_of((tokens[at - 1], tokens[at]), none)
            if at < len(ranks):
                ranks[at] = rank_of((tokens[at], tokens[at + 1]), none)
        return tokens

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the merge of each pair of ids; the number of merges where there is none."""
        keys = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.order[at], len(self.merged))

    def merge_all(self, runs: list[bytes]) -> list[bytes]:
        """Little-endian 32-bit ids of many short runs of bytes (none empty), one merge in each at a time."""
        run = np.repeat(np.arange(len(runs)), [len(data) for data in runs])
        tokens, none = np.array(self.first)[np.frombuffer(b"".join(runs), np.uint8)], len(self.merged)
        ranks = np.full(len(run), none)  # of each token and its successor
        inner = np.flatnonzero(run[1:] == run[:-1])
        ranks[inner] = self._ranks(tokens[inner], tokens[inner + 1])
        merged, ready = np.array(self.merged), []
        while len(run):
            starts = np.flatnonzero(np.r_[True, run[1:] != run[:-1]])
            best = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(np.r_[starts, len(run)]))
            open_ = best < none
            ready.append((run[~open_], tokens[~open_]))
            run, tokens, ranks, best = run[open_], tokens[open_], ranks[open_], best[open_]
            at = np.flatnonzero(ranks == best)
            at = at[np.r_[True, run[at[1:]] != run[at[:-1]]][:len(at)]]  # the leftmost in each run
            tokens[at] = merged[ranks[at]]
            keep = np.ones(len(run), bool)
            keep[at + 1] = False
            run, tokens, ranks = run[keep], tokens[keep], ranks[keep]
            at -= np.arange(len(at))
            changed = np.r_[at, at[at > 0] - 1]
            ranks[changed] = none
            changed = changed[changed + 1 < len(run)]
            changed = changed[run[changed] == run[changed + 1]]
            ranks[changed] = self._ranks(tokens[changed], tokens[changed + 1])
        run, tokens = (np.concatenate(x) for x in zip(*ready))
        order = np.argsort(run, kind="stable")
        ids = tokens[order].astype("<u4").tobytes()
        ends = (4 * np.cumsum(np.bincount(run, minlength=len(runs)))).tolist()
        return [ids[start:end] for start, end in zip([0, *ends], ends)]

    def stream(self, data: bytes, window: int = WINDOW) -> Iterator[int]:
        """Ids of any run of bytes; each leaves once it is final."""
        start, size = 0, self.lookahead + window
        while start < len(data):
            last, end = start + size >= len(data), start + size - self.lookahead
            for token in self.merge(data[start:start + size]):
                after = start + len(self.bytes_of[token])
                if not last and after >= end:
                    break
                yield token
                start = after
            else:
                return
            if after - start >= window:  # a token longer than the window
                size += window


def _unassigned(text: str) -> bool:
    """Whether characters are so new that Unicode versions may disagree about their kind."""
    return not text.isascii() and any(unicodedata.category(c) == "Cn" for c in set(text))


class StreamTokenizer:
    """Encodes and decodes whole texts in parts, as the library of the vocabulary file would."""

    def __init__(self, file: bytes):
        import tokenizers

        content = json.loads(file)
        splitter = content["pre_tokenizer"]
        if (content["model"]["type"], splitter["type"]) != ("BPE", "ByteLevel") or splitter["add_prefix_space"] \
                or not splitter["use_regex"] or content["normalizer"]:
            raise ValueError("only byte-level BPE without normalisation can be streamed")
        self.list = MergeList(content["model"])
        self.special = {token["content"]: token["id"] for token in content["added_tokens"]}
        if any(token[flag] for token in content["added_tokens"] for flag in ("single_word", "lstrip", "rstrip")):
            raise ValueError("special tokens that take in their surroundings are not supported")
        texts = self.list.bytes_of | {i: text.encode() for text, i in self.special.items()}
        self.bytes_of = [texts.get(i, b"") for i in range(max(texts) + 1)]
        self.split_special = regex.compile("|".join(f"({regex.escape(text)})" for text in self.special)) if self.special else None
        self.split = regex.compile(PATTERN).findall
        self.splitter = tokenizers.Tokenizer.from_str(file.decode()).pre_tokenizer
        self.known: dict[str, bytes] = {}

    def pieces(self, text: str) -> Iterator[list[str]]:
        """What is merged on its own, for one part of ``text`` after the other."""
        for run in self.split_special.split(text) if self.split_special else [text]:
            if run in self.special:
                yield [run]
            elif run:
                for part in parts(run):
                    yield [part[start:end] for _, (start, end) in self.splitter.pre_tokenize_str(part)] \
                        if _unassigned(part) else self.split(part)

    def learn(self, pieces: set[str]) -> None:
        """Remember the ids of short pieces."""
        new = [piece for piece in pieces if piece not in self.known and len(piece) <= SHORT]
        if len(self.known) + len(new) > PIECES_KEPT or not self.known:
            self.known = {text: np.array([i], "<u4").tobytes() for text, i in self.special.items()}
            new = [piece for piece in pieces if len(piece) <= SHORT and piece not in self.special]
        if new:
            self.known.update(zip(new, self.list.merge_all([piece.encode() for piece in new])))

    def encode(self, pieces: Iterator[list[str]]) -> Iterator[np.ndarray]:
        """Ids of the pieces of a text, part by part."""
        for part in pieces:
            self.learn(set(part))
            known = self.known.get
            yield np.frombuffer(b"".join([
                known(piece) or np.fromiter(self.list.stream(piece.encode()), "<u4").tobytes() for piece in part]), "<u4")

    def encode_all(self, texts: list[str]) -> Iterator[Iterator[np.ndarray]]:
        """Ids of each text, part by part. The new pieces of all shorter texts are learnt at once."""
        split = [list(self.pieces(text)) if len(text) <= PART else None for text in texts]
        self.learn(set().union(*(part for lists in split if lists for part in lists)))
        for text, lists in zip(texts, split):
            yield self.encode(self.pieces(text) if lists is None else lists)

    def decode(self, ids: Iterator[np.ndarray]) -> Iterator[str]:
        """Text of ids, part by part; unknown ids are skipped, bytes that form no character become U+FFFD."""
        state = codecs.getincrementaldecoder("utf-8")("replace")
        for part in ids:
            known = part[part < len(self.bytes_of)]
            yield state.decode(b"".join(map(self.bytes_of.__getitem__, known.tolist())))
        yield state.decode(b"", final=True)


@functools.lru_cache(maxsize=1)
def stream_tokenizer(file: bytes) -> StreamTokenizer:
    """One tokenizer per Python worker, so its known pieces serve all of its tasks."""
    return StreamTokenizer(file)


def _round_trip(file, keep: bool) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = stream_tokenizer(file.value)
        names = list(map(str, range(len(tokenizer.bytes_of))))
        for batch in batches:
            counts, digests, decoded, kept = [], [], [], []
            for first, end, _, _ in text_chunks(texts := pc.fill_null(batch.column("text"), "")):
                for ids in tokenizer.encode_all(texts[first:end].to_pylist()):
                    count, of_ids, of_text, all_ids = 0, hashlib.sha256(), hashlib.sha256(), []

                    def read() -> Iterator[np.ndarray]:
                        nonlocal count
                        for part in ids:
                            of_ids.update(("," * (count > 0) + ",".join(map(names.__getitem__, part.tolist()))).encode())
                            count += len(part)
                            if keep:
                                all_ids.append(part)
                            yield part

                    for part in tokenizer.decode(read()):
                        of_text.update(part.encode())
                    counts.append(count)
                    digests.append(of_ids.hexdigest())
                    decoded.append(of_text.hexdigest())
                    kept.append(np.concatenate([np.empty(0, np.int64), *all_ids]).astype(np.int64) if keep else None)
            columns = {"doc_id": batch.column("doc_id"), "n_tokens": pa.array(counts, pa.int64()),
                       "ids_sha256": pa.array(digests, pa.string()), "decoded_sha256": pa.array(decoded, pa.string())}
            if keep:
                columns["ids"] = pa.array(kept, pa.list_(pa.int64()))
            yield pa.RecordBatch.from_pydict(columns)
    return run


def stream_token_ids(docs: DataFrame, tokenizer_path: str, keep_ids: bool = False) -> DataFrame:
    """Per row of ``docs`` (doc_id long, text): doc_id, n_tokens, ids_sha256, decoded_sha256.

    The digests are those of the decimal ids joined by commas and of the text decoded from
    them. ``keep_ids`` adds the ids themselves (``ids`` array<long>). Special strings in a text
    become their special id; nothing is added, cut or padded. A NULL text is the empty text,
    which has no ids. Repeated rows each give a row; other columns are ignored.
    """
    with open(tokenizer_path, "rb") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _round_trip(content, keep_ids), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
        + ", ids array<long>" * keep_ids)


def streamed_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Token count, digest of the ids and digest of the decoded text of every document."""
    return stream_token_ids(documents(spark, root), tokenizer_file("byte_bpe_50k.json"))
