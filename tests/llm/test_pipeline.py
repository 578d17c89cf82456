"""The corpus pipeline and its stages on documents made up for these tests."""

import random

import pytest
from lessonlake.llm import quality

# Columns with names that operators use themselves.
EXTRA = {"row": "r", "pairs": "p", "singles": "s", "score": "x", "n_words": "n", "n_bytes": "b", "kept": "k", "gram": "g", "a b": "c"}


def sentence(words: int) -> str:
    return " ".join(random.choice("the of river bank fox green house stone wind".split()) + str(random.randrange(40)) for _ in range(words))


@pytest.fixture(scope="module")
def made_up():
    random.seed(12)
    texts = {i: sentence(120) for i in range(40)}
    passage = sentence(60)
    texts |= {50: texts[1].upper(), 51: texts[1], 52: " ".join([*texts[2].split()[:-3], "three", "other", "words"]),
              60: f"{sentence(60)} {passage} {sentence(60)}", 61: f"{sentence(50)} {passage} {sentence(50)}",
              70: "too short", 71: "", 72: None, 73: "again and again " * 40}
    return texts, passage


@pytest.fixture(scope="module")
def folder(spark, made_up, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("corpus"))
    names = ", ".join(f"`{name}` string" for name in EXTRA)
    rows = [(i, text, len(text or ""), *EXTRA.values()) for i, text in made_up[0].items()]
    spark.createDataFrame(rows, f"doc_id long, text string, n_chars int, {names}").write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, 1) for i in range(65)], "doc_id long, quality int").write.parquet(f"{root}/labels.parquet")
    return root


def test_quality_keeps_other_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    judged = quality.judge(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    assert {tuple(r) for r in judged.select("row", "pairs", "singles", "n_bytes").collect()} == {("r", "p", "s", "b")}
