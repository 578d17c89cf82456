"""Periodic runs against a search of every lag, on texts made up for these tests."""

import hashlib
import random
import re

import numpy as np

from lessonlake.llm import periodic_runs

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def runs_by_lag(words):
    found = {}
    for q in range(1, len(words) // 3 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i > start and i - start + q >= max(24, 3 * q):
                found.setdefault((start, i - start + q), q)  # smaller lags come first
            i += 1
    return sorted((start, length, q) for (start, length), q in found.items())


def made_up_texts():
    random.seed(11)
    texts = [None, "", " \n", "word", "a " * 23, "a " * 24, "a\x1cb " * 30, "x y z " * 8, "x y z " * 7, "é\tü\n" * 40 + "é"]
    for _ in range(150):
        parts = []
        for _ in range(random.randrange(1, 6)):
            period = [random.choice("abcdef") + random.choice(["", "", "1"]) for _ in range(random.choice([1, 2, 3, 7, 8, 9, 17, 40, 70]))]
            parts += (period * random.randrange(1, 9))[:random.randrange(1, 300)]
            parts += [f"w{random.randrange(300)}" for _ in range(random.choice([0, 0, 1, 30]))]
        texts.append(" ".join(parts))
    return texts + [" ".join(random.choice("ab") for _ in range(700)), "long text " * 20_000, texts[15], texts[15]]


def test_runs_and_collapsed_texts(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, text, 5, "x") for i, text in enumerate(texts)], "doc_id long, text string, start int, runs string")
    summary = {r["doc_id"]: r for r in periodic_runs.run_summary(docs).collect()}
    with_runs = 0
    for r in periodic_runs.collapse_runs(docs).collect():
        words = WORD.findall(texts[r["doc_id"]] or "")
        expected = runs_by_lag(words) if len(words) < 10_000 else [(0, 40_000, 2)]
        assert [tuple(run) for run in r["runs"]] == expected
        dropped = {i for start, length, q in expected for i in range(start + q, start + length)}
        collapsed = " ".join(word for i, word in enumerate(words) if i not in dropped)
        assert r["collapsed"] == collapsed
        most = max(expected, key=lambda run: (run[1] / run[2], -run[0], -run[2]), default=(None, None, None))
        row = summary[r["doc_id"]]
        assert tuple(row)[1:5] == (len(expected), *most)
        assert row["exponent_milli"] == (1000 * most[1] // most[2] if expected else None)
        assert row["runs_sha256"] == hashlib.sha256("".join(f"{s},{n},{q}\n" for s, n, q in expected).encode()).hexdigest()
        assert row["collapsed_sha256"] == hashlib.sha256(collapsed.encode()).hexdigest()
        with_runs += bool(expected)
    assert with_runs > 60 and len(summary) == len(texts)


def test_no_documents(spark):
    assert periodic_runs.run_summary(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_random_sequences():
    random.seed(1)
    for _ in range(400):
        words = [random.randrange(2) for _ in range(random.randrange(20))] * random.randrange(2, 9)
        words[random.randrange(len(words) + 1):0] = [random.randrange(2)] * random.randrange(40)
        found = periodic_runs.find_runs(np.array(words, np.int64), np.arange(len(words)))
        assert sorted(map(tuple, found.tolist())) == runs_by_lag(words)
