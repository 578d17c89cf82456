"""Periodic runs: stretches of a text in which the same few words follow each other again and again.

Words that occur too rarely to be part of a run split a text, and the parts are counted and
split again until nothing changes; most of a natural text is gone by then. In what is left,
the distance from every window of words to its next occurrence gives the lag of the run
around it, for windows of 8, 16, 32 ... words in turn. All texts of a batch are worked on at
once, with gaps between them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lessonlake.llm.common import text_chunks

MIN_WORDS = 24  # of a run
MIN_REPEATS = 3  # how often a run holds its period, at least
BATCH_BYTES = 1 << 22  # texts worked on at once; a longer one is worked on alone

FIRST_WIDTH = 8  # words of the first window that is searched for lags

RUNS = "array<struct<start: long, length: long, period: long>>"


class _Numbers(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _split_by_frequency(words: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places that can still be part of a run, and a name for each word within its segment.

    A segment is a stretch of neighbouring places. Words that occur fewer than MIN_REPEATS
    times in their segment split it; segments of fewer than MIN_WORDS words are dropped.
    """
    names = words
    while len(words):
        starts = np.flatnonzero(np.r_[True, np.diff(places) != 1])
        sizes = np.diff(np.r_[starts, len(words)])
        segment = np.repeat(np.arange(len(starts)), sizes)
        _, names, count = np.unique(segment * (words.max() + 1) + words, return_inverse=True, return_counts=True)
        keep = (count[names] >= MIN_REPEATS) & (sizes[segment] >= MIN_WORDS)
        if keep.all():
            break
        words, places = words[keep], places[keep]
    return places, names


def _runs_of_equal_lag(places: np.ndarray, names: np.ndarray, width: int) -> np.ndarray:
    """Runs with periods of more than half a window and at most a whole one (the first width: any up to it)."""
    order = np.argsort(names, kind="stable")
    same = names[order[1:]] == names[order[:-1]]
    lag = np.zeros(len(places), np.int64)
    lag[order[:-1][same]] = (places[order[1:]] - places[order[:-1]])[same]
    lag[(lag > width) | (lag <= (width // 2 if width > FIRST_WIDTH else 0))] = 0
    starts = np.flatnonzero(np.r_[True, (np.diff(lag) != 0) | (np.diff(places) != 1)])
    period = lag[starts]
    length = np.diff(np.r_[starts, len(lag)]) - 1 + width + period
    long_enough = (period > 0) & (length >= np.maximum(MIN_WORDS, MIN_REPEATS * period))
    return np.column_stack([places[starts], length, period])[long_enough]


def find_runs(words: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Rows (place, length, period) of all runs in numbered words; a gap in ``places`` ends a text.

    A window at least as long as the period next occurs exactly one period later, wherever it
    starts in the run, and nowhere sooner. A run is therefore a stretch of places with equal
    lags. Only windows that occur twice in a segment are doubled.
    """
    places, names = _split_by_frequency(words, places)
    found, width = [np.empty((0, 3), np.int64)], 1
    while len(places):
        if width >= FIRST_WIDTH:
            found.append(_runs_of_equal_lag(places, names, width))
        name_at = np.full(places[-1] + width + 1, -1)
        name_at[places] = names
        second = name_at[places + width]
        whole = second >= 0
        places = places[whole]
        _, names, count = np.unique(names[whole] * (name_at.max() + 1) + second[whole], return_inverse=True, return_counts=True)
        again = count[names] > 1
        places, names, width = places[again], names[again], 2 * width
    return np.concatenate(found)


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        all_runs, kept = [], []
        for first, end, offsets, data in text_chunks(batch.column("text"), BATCH_BYTES):
            # Splitting bytes cuts at ASCII white space only.
            texts = [data[offsets[k]:offsets[k + 1]].tobytes().split() for k in range(end - first)]
            sizes = np.array([len(words) for words in texts])
            starts = np.cumsum(sizes + 1) - sizes - 1
            numbers = _Numbers()
            words = np.fromiter((numbers[word] for text in texts for word in text), np.int64, sizes.sum())
            runs = find_runs(words, np.arange(len(words)) + np.repeat(np.arange(len(texts)), sizes))
            text_of = np.searchsorted(starts, runs[:, 0], "right") - 1
            runs[:, 0] -= starts[text_of]
            order = np.lexsort([runs[:, 2], runs[:, 0], text_of])
            bounds = np.searchsorted(text_of[order], np.arange(len(texts) + 1))
            for k, words_of in enumerate(texts):
                own = runs[order[bounds[k]:bounds[k + 1]]].tolist()
                all_runs.append([dict(zip(("start", "length", "period"), run)) for run in own])
                if own:
                    keep = np.ones(len(words_of), bool)
                    for start, length, period in own:
                        keep[start + period:start + length] = False
                    words_of = [words_of[i] for i in np.flatnonzero(keep)]
                kept.append(b" ".join(words_of))
        run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(all_runs, pa.list_(run)), pa.array(kept, pa.binary()).cast(pa.string())],
            ["doc_id", "runs", "collapsed"])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id long, text): doc_id, runs, collapsed.

    ``runs`` lists every run by start and period, counted in words from 0. ``collapsed`` is the
    text without what repeats the first period of a run, its words joined by one blank. A NULL
    or empty text has no runs and collapses to the empty text. Repeated rows each give a row;
    other columns are ignored.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _collapse, f"doc_id long, runs {RUNS}, collapsed string")


def run_summary(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: number of runs, the one with most repeats, and digests of runs and collapsed text.

    The run with the greatest length per period counts, the first of equal ones; its columns
    are NULL where a text has no run.
    """
    none = F.lit(None).cast("struct<start: long, length: long, period: long>")
    most = F.reduce("runs", none, lambda best, run: F.when(
        best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best))
    lines = F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    return collapse_runs(docs).withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
