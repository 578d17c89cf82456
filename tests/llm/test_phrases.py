"""Collocations against plain counting, on small documents made up for these tests."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from lessonlake.llm import phrases

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def made_up_rows():
    random.seed(5)
    common = ["new", "york", "city", "of", "The", "É", "a", "b", "c"]
    fixed = ["New York City hall", "a b a b a b", "of the of the", "one two three four five six"]
    rows = []
    for i in range(120):
        words = [random.choice(fixed if random.random() < 0.4 else common) for _ in range(random.randrange(30))]
        text = "".join(w + random.choice([" ", " ", " ", "\t", ", ", ".", "\n", "  "]) for w in words)
        rows.append((text, random.choice(["en", "en", "de", None, ""])))
    return rows + [(None, "en"), ("", "en"), (" \t", None), ("...", "de"), rows[0], rows[0], ("x\x1cy x\x1cy " * 9, "fr"), ("a " * 500, "en")]


def expected_rows(rows, least, longest=5):
    found = {}
    for text, lang in rows:
        counts = found.setdefault(lang if lang is not None else "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            for k in range(1, longest + 1):
                counts.update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in found.items():
        n = sum(v for p, v in f.items() if len(p) == 1)
        candidates = {p: v for p, v in f.items() if len(p) > 1 and v >= least}
        for p, a in candidates.items():
            if any(len(q) > len(p) and b >= a and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in candidates.items()):
                continue
            score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            out.append((lang, " ".join(p), a, f[p[:k]], f[p[k:]], n, score))
    return sorted(out)


@pytest.mark.parametrize("shard_words, longest", [(10**6, 5), (40, 5), (500, 2), (500, 3)])
def test_collocations_equal_plain_counting(spark, shard_words, longest):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], "text string, lang string, n long, words string")
    found = phrases.find_collocations(docs, min_count=8, longest=longest, shard_words=shard_words)
    assert sorted(tuple(r) for r in found.collect()) == expected_rows(rows, 8, longest)


def test_no_documents(spark):
    assert phrases.find_collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_index_lists_every_phrase():
    random.seed(9)
    words = np.array([random.choice([0, 1, 2, 2, 3]) for _ in range(400)], np.int32)
    for size, (found, counts) in enumerate(phrases.list_phrases(words, 6), 2):
        runs = (tuple(words[i:i + size].tolist()) for i in range(len(words) - size + 1))
        assert {tuple(p): n for p, n in zip(found.tolist(), counts.tolist())} == Counter(r for r in runs if 0 not in r)


def test_rare_phrases_do_not_become_rows():
    """A shard sends its phrases in one row per part, and is told only which of its pairs are frequent."""
    phrase_ids = np.array([(i, i + 1) for i in range(1000)] + [(7, 2**40)])
    counts = np.r_[np.ones(1000, np.int64), 5]
    dealt = [phrases._dealt(pa.table({"shard": [shard]}), phrase_ids, counts, 4) for shard in (11, 12)]
    assert [len(rows) for rows in dealt] == [4, 4]
    found = []
    for part in range(4):
        rows = pa.concat_tables(dealt).filter(pc.field("part") == part)
        found += phrases._summed(10)(rows).to_pylist()
    assert [(r["words"], r["n"]) for r in found if r["words"]] == [([7, 2**40], 10)]
    told = [(r["of"], *phrases._phrases_in(r["pairs"], 2).tolist()) for r in found if r["of"]]
    assert sorted(t for t in told if len(t) > 1) == [(11, [7, 2**40]), (12, [7, 2**40])]
