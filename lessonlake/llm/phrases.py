"""Collocations: phrases whose words occur together far more often than apart.

Documents are gathered into shards of bounded size. Each shard holds its words as numbers and
lists its phrases with a Burrows-Wheeler index that grows phrases on either side. Counts are
summed across shards, in two steps: pairs of words first, then longer phrases, which can only
be frequent where every pair in them is. What is frequent is always decided on the sums, so
nothing depends on how documents fall into shards. Phrases travel sorted and compressed, many in
a row, because most of them turn out to be rare.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lessonlake.llm.common import documents, mix
from lessonlake.operators.workspace import Workspace

MIN_COUNT = 100
MAX_WORDS = 5
BEST = 2000
SHARD_WORDS = 3_000_000  # a shard ends with the document that reaches this size

# Bytes that end a piece of text; all of them become a full stop, and A-Z become lower case.
_PIECE_ENDS = b".,;:!?\n\v\f\r"
_FOLDED = bytes.maketrans(_PIECE_ENDS + bytes(range(65, 91)), b"." * len(_PIECE_ENDS) + bytes(range(97, 123)))

SHARDS = "shard long, ids binary, lang string, word string, number int, n long"


def _packed(ids: np.ndarray) -> bytes:
    """Whole numbers, compressed; their first bytes come first, then their second ones, and so on."""
    return zstandard.compress(ids.view(np.uint8).reshape(-1, ids.itemsize).T.tobytes())


def _unpacked(data: bytes, kind: type = np.int32) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


class _Numbers(dict):
    """Numbers new words from a counter that the languages of a shard share."""

    def __init__(self, names: list[tuple[str, bytes]], lang: str):
        super().__init__()
        self.names, self.lang = names, lang

    def __missing__(self, word: bytes) -> int:
        self.names.append((self.lang, word))
        self[word] = number = len(self.names)
        return number


def _shard_rows(parts: list[np.ndarray], names: list[tuple[str, bytes]]) -> Iterator[pa.RecordBatch]:
    """One row with the word numbers of a shard, then one row per distinct word."""
    shard, ids = uuid.uuid4().int >> 65, np.concatenate(parts)
    types = [pa.int64(), pa.binary(), pa.string(), pa.string(), pa.int32(), pa.int64()]
    columns = ["shard", "ids", "lang", "word", "number", "n"]
    yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip([shard, _packed(ids.astype(np.int32)), None, None, None, None], types)],
                                     columns)
    counts = np.bincount(ids, minlength=len(names) + 1)[1:]
    for first in range(0, len(names), 100_000):
        some = names[first:first + 100_000]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(some), shard)), pa.nulls(len(some), pa.binary()), pa.array([lang for lang, _ in some]),
             pa.array([word for _, word in some], pa.binary()).cast(pa.string()),
             pa.array(np.arange(first + 1, first + 1 + len(some), dtype=np.int32)),
             pa.array(counts[first:first + len(some)], pa.int64())], columns)


def _to_shards(shard_words: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, names, numbers, size = [], [], {}, 0
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                words = text.as_py().encode().translate(_FOLDED).replace(b".", b" . ").split()
                if not words:
                    continue
                known = numbers.get(lang)
                if known is None:
                    known = numbers[lang] = _Numbers(names, lang)
                    known[b"."] = 0  # between pieces
                parts += [np.fromiter(map(known.__getitem__, words), np.int32, len(words)), np.zeros(1, np.int32)]
                size += len(words)
                if size >= shard_words:
                    yield from _shard_rows(parts, names)
                    parts, names, numbers, size = [], [], {}, 0
        if parts:
            yield from _shard_rows(parts, names)
    return run


class SidedIndex:
    """Burrows-Wheeler transform of a word sequence that grows phrases by the word before them.

    Suffixes are sorted by their first ``depth`` words, which places all occurrences of a
    phrase of up to that many words next to each other.
    """

    def __init__(self, words: np.ndarray, depth: int):
        ranks, width = words.astype(np.int64), 1
        while width < depth:  # ranks by twice as many words
            following = np.zeros_like(ranks)
            following[:-width] = ranks[width:]
            ranks = np.unique(ranks * (ranks.max() + 1) + following, return_inverse=True)[1]
            width *= 2
        order = np.argsort(ranks, kind="stable")
        row_of = np.empty_like(order)
        row_of[order] = np.arange(len(order))
        self.before = words[order - 1]
        self.row_before = row_of[order - 1]


def _grow(index: SidedIndex, low: np.ndarray, other_low: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, ...]:
    """All one-word extensions of phrases, given by their intervals in both indexes.

    Returns the phrase each comes from, the added word, and the new intervals: the rows in
    ``index`` follow from the transform, those in the other index from how many occurrences
    of the phrase stand next to a smaller word.
    """
    starts = np.cumsum(size) - size
    phrase = np.repeat(np.arange(len(size)), size)
    rows = np.arange(len(phrase)) - starts[phrase] + low[phrase]
    added = index.before[rows].astype(np.int64)
    order = np.argsort(phrase * (int(added.max(initial=0)) + 1) + added, kind="stable")
    phrase, added, rows = phrase[order], added[order], index.row_before[rows[order]]
    first = np.flatnonzero(np.r_[True, (phrase[1:] != phrase[:-1]) | (added[1:] != added[:-1])][:len(phrase)])
    counts = np.diff(np.r_[first, len(phrase)])
    lows = np.minimum.reduceat(rows, first) if len(first) else first
    phrase, added = phrase[first], added[first]
    real = added > 0
    return tuple(x[real] for x in (phrase, added, lows, other_low[phrase] + first - starts[phrase], counts))


def list_phrases(words: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(phrases, counts) of each size from 2 to ``longest`` in a sequence where 0 separates pieces.

    Phrases grow to the left and to the right in turn, in an index of the sequence and one of
    its reverse.
    """
    words = np.r_[words, np.zeros(1, words.dtype)]  # the ends of the sequence do not meet
    left = SidedIndex(words, longest - 1)
    right = SidedIndex(words[::-1], longest - 1) if longest > 2 else None
    counts = np.bincount(words)
    low = right_low = (np.cumsum(counts) - counts)[1:]
    phrases, size = np.arange(1, len(counts))[:, None], counts[1:]
    for length in range(2, longest + 1):
        if length % 2 == 0:
            origin, added, low, right_low, size = _grow(left, low, right_low, size)
            phrases = np.column_stack([added, phrases[origin]])
        else:
            origin, added, right_low, low, size = _grow(right, right_low, low, size)
            phrases = np.column_stack([phrases[origin], added])
        yield phrases, size


def _one_sequence(shard: pa.Table) -> np.ndarray:
    return _unpacked(shard.column("ids")[0].as_py())


def _dealt(shard: pa.Table, phrases: np.ndarray, counts: np.ndarray, parts: int) -> pa.Table:
    """Phrases of one size and their counts in a shard, packed in one row for each part of all phrases."""
    hashes = np.zeros(len(phrases), np.uint64)
    for words in phrases.T:
        hashes = mix(hashes + words.astype(np.uint64) + np.uint64(1))
    part = (hashes % np.uint64(parts)).astype(np.int32)
    order = np.lexsort((*phrases.T[::-1], part))
    part, phrases, counts = part[order], phrases[order], counts[order].astype(np.int32)
    first = np.flatnonzero(np.diff(part, prepend=-1))
    ranges = list(zip(first, [*first[1:], len(part)]))
    return pa.table({"part": part[first], "shard": np.full(len(first), shard.column("shard")[0].as_py()),
                     "size": np.full(len(first), phrases.shape[1], np.int32),
                     "phrases": pa.array([_packed(phrases[a:b].T.ravel()) for a, b in ranges], pa.binary()),
                     "counts": pa.array([_packed(counts[a:b]) for a, b in ranges], pa.binary())})


DEALT = "part int, shard long, size int, phrases binary, counts binary"


def _phrases_in(data: bytes, size: int) -> np.ndarray:
    return _unpacked(data, np.int64).reshape(size, -1).T


def _summed(min_count: int) -> Callable:
    """Sums one part of all phrases over the shards.

    Returns a row (words, n) for each frequent phrase, and for each shard a row (of, pairs) with
    those of its pairs that are frequent.
    """
    def run(part: pa.Table) -> pa.Table:
        words, sums, shards, pairs = [], [], [], []
        sizes = part.column("size").to_numpy()
        for size in np.unique(sizes):
            rows = part.filter(pa.array(sizes == size))
            own = [_phrases_in(x.as_py(), size) for x in rows.column("phrases")]
            phrases = np.concatenate(own)
            counts = np.concatenate([_unpacked(x.as_py()) for x in rows.column("counts")])
            order = np.lexsort(phrases.T)
            new = np.zeros(len(order), bool)
            new[0] = True
            for column in phrases.T:
                new[1:] |= np.diff(column[order]) != 0
            first = np.flatnonzero(new)
            n = np.add.reduceat(counts[order], first, dtype=np.int64)
            frequent = n >= min_count
            words += phrases[order[first[frequent]]].tolist()
            sums += n[frequent].tolist()
            if size == 2:
                kept = np.empty(len(order), bool)
                kept[order] = np.repeat(frequent, np.diff(np.r_[first, len(order)]))
                shards += rows.column("shard").to_pylist()
                pairs += [_packed(x[k].T.ravel()) for x, k in zip(own, np.split(kept, np.cumsum([len(x) for x in own])[:-1]))]
        return pa.table({"words": pa.array(words + [None] * len(pairs), pa.list_(pa.int64())),
                         "n": pa.array(sums + [None] * len(pairs), pa.int64()),
                         "of": pa.array([None] * len(words) + shards, pa.int64()),
                         "pairs": pa.array([None] * len(words) + pairs, pa.binary())})
    return run


SUMMED = "words array<long>, n long, of long, pairs binary"


def _pairs(parts: int) -> Callable:
    def run(shard: pa.Table, known: pa.Table) -> pa.Table:
        """Pairs of frequent words in one shard, by the ids of the words."""
        words, numbers = _one_sequence(shard), known.column("number").to_numpy()
        ids = np.zeros(int(words.max()) + 1, np.int64)
        ids[numbers] = known.column("id").to_numpy()
        frequent = np.zeros(len(ids), bool)
        frequent[numbers] = True
        pairs, counts = next(list_phrases(np.where(frequent[words], words, 0), 2))
        return _dealt(shard, ids[pairs], counts, parts)
    return run


def _longer(longest: int, parts: int) -> Callable:
    def run(shard: pa.Table, known: pa.Table) -> pa.Table:
        """Phrases of three words or more of one shard in which every pair is frequent."""
        words = _one_sequence(shard).astype(np.int64)
        named = known.filter(known.column("number").is_valid())
        numbers, named = named.column("number").to_numpy(), named.column("id").to_numpy()
        ids, factor = np.zeros(int(words.max()) + 1, np.int64), int(words.max()) + 1
        ids[numbers] = named
        order = np.argsort(named)
        pairs = np.concatenate([np.empty((0, 2), np.int64), *(
            _phrases_in(x, 2) for x in known.column("pairs").drop_null().to_pylist())])
        first, second = numbers[order][np.searchsorted(named[order], pairs)].astype(np.int64).T
        linked = np.r_[np.isin(words[:-1] * factor + words[1:], first * factor + second), False]
        used = linked | np.r_[False, linked[:-1]]
        # Keep linked words only, with a 0 after each one whose successor is not linked to it.
        kept = np.column_stack([words, np.zeros_like(words)])[np.column_stack([used, used & ~linked])]
        _, kept = np.unique(np.r_[0, kept], return_inverse=True)
        numbers = np.unique(np.r_[0, words[used]])
        return pa.concat_tables([_dealt(shard, ids[numbers[phrases]], n, parts)
                                 for phrases, n in list_phrases(kept, longest) if phrases.shape[1] > 2])
    return run


def find_collocations(docs: DataFrame, min_count: int = MIN_COUNT, longest: int = MAX_WORDS,
                      shard_words: int = SHARD_WORDS) -> DataFrame:
    """All collocations of ``docs`` (text, lang): lang, phrase, a, l, r, n, score.

    Per language, ``n`` counts all words and ``a`` the occurrences of a phrase of 2 to
    ``longest`` words, ``min_count`` at least. The phrase is cut in two where the parts attract
    each other least: ``l`` and ``r`` count the parts, and ``score`` is
    ``floor(1000 * a * n / (l * r))``. Ties go to the shortest first part. A phrase that occurs
    only inside one longer phrase is left out.

    Phrases never cross ``.,;:!?`` or a line end, and A-Z count as lower case. A NULL text has
    no words; a NULL language is ``und``. Repeated rows count each time. Other columns are ignored.
    """
    spark = docs.sparkSession
    workspace = Workspace(spark, "collocations")
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text")).where("text is not null")
    shards = workspace.store(texts.mapInArrow(_to_shards(shard_words), SHARDS), "shards")
    sequences, counted = shards.where("ids is not null").select("shard", "ids"), shards.where("ids is null").drop("ids")

    totals = counted.groupBy("lang").agg(F.sum("n").alias("n"))
    # One shuffle sums the counts of all shards and tells each shard which of its words are frequent.
    same = Window.partitionBy("lang", "word")
    known = workspace.store(counted.withColumn("row", F.monotonically_increasing_id()).select(
        F.col("shard").alias("of"), "number", "lang", "word", F.sum("n").over(same).alias("total"), F.min("row").over(same).alias("id"))
        .where(F.col("total") >= min_count), "words")
    words = known.select("lang", "word", "id", F.col("total").alias("n")).distinct()
    parts = max(1, 2 * sequences.count())  # each of them has about half as many phrases as a shard
    named = known.select("of", "number", "id")
    local = sequences.groupBy("shard").cogroup(named.groupBy("of")).applyInArrow(_pairs(parts), DEALT)
    pairs = workspace.store(local.groupBy("part").applyInArrow(_summed(min_count), SUMMED), "pairs")
    frequent = pairs.where("words is not null").select("words", "n")
    if longest > 2:
        told = named.withColumn("pairs", F.lit(None).cast("binary")).unionByName(
            pairs.where("of is not null").select("of", "pairs"), allowMissingColumns=True)
        longer = sequences.groupBy("shard").cogroup(told.groupBy("of")).applyInArrow(_longer(longest, parts), DEALT)
        frequent = frequent.union(longer.groupBy("part").applyInArrow(_summed(min_count), SUMMED).select("words", "n"))
    frequent = workspace.store(frequent, "frequent")
    result = workspace.store(_scored(frequent, words, totals), "collocations")
    for name in ("shards", "words", "pairs", "frequent"):
        workspace.drop(name)
    return result


def _scored(frequent: DataFrame, words: DataFrame, totals: DataFrame) -> DataFrame:
    """Scores and spelling of the frequent phrases that no longer one makes redundant."""
    size = F.size("words")
    inner = frequent.where(size > 2).select(
        F.explode(F.array(F.slice("words", F.lit(1), size - 1), F.slice("words", F.lit(2), size - 1))).alias("words"), "n")
    phrases = frequent.join(inner, ["words", "n"], "left_anti").withColumnRenamed("n", "a")
    parts = frequent.union(words.select(F.array("id").alias("words"), "n"))
    cuts = (phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), size - 1)))
            .withColumns({"head": F.slice("words", F.lit(1), F.col("cut")),
                          "tail": F.slice("words", F.col("cut") + 1, size - F.col("cut"))})
            .join(parts.select(F.col("words").alias("head"), F.col("n").alias("l")), "head")
            .join(parts.select(F.col("words").alias("tail"), F.col("n").alias("r")), "tail")
            .select("words", "a", "cut", "l", "r"))
    # Every word of a phrase has its language; the first one tells that of the phrase.
    spelt = (phrases.select("words", F.posexplode("words").alias("at", "id"))
             .join(words.select("id", "lang", "word"), "id").groupBy("words")
             .agg(F.first("lang").alias("lang"), F.array_sort(F.collect_list(F.struct("at", "word"))).alias("spelt"))
             .select("words", "lang", F.array_join(F.col("spelt.word"), " ").alias("phrase"))
             .join(totals, "lang"))
    exact = {c: F.col(c).cast("decimal(16,0)") for c in ("a", "l", "r", "n")}
    scored = cuts.join(spelt, "words").withColumns({"top": exact["a"] * F.lit(1000) * exact["n"], "bottom": exact["l"] * exact["r"]})
    best = F.min(F.struct(F.expr("top div bottom").alias("score"), "cut", "l", "r")).alias("best")
    return (scored.groupBy("words", "lang", "phrase", "a", "n").agg(best)
            .select("lang", "phrase", "a", "best.l", "best.r", "n", "best.score"))


def top_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The best collocations of every language in the documents table, in order of their rank."""
    found = find_collocations(documents(spark, root))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (found.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= BEST)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
