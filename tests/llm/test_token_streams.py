"""Streamed byte-level BPE against the tokenizers library, on texts made up for these tests."""

import hashlib
import json
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from lessonlake.llm import token_streams
from lessonlake.llm.common import tokenizer_file

PATH = tokenizer_file("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


@pytest.fixture(scope="module")
def own():
    with open(PATH, "rb") as file:
        return token_streams.StreamTokenizer(file.read())


TEXTS = ["", None, " ", "a", "It's the end;  we'll\n\n see \t x\x1cy z　", "é ü 漢字かな😀 ́", "<|endoftext|>", "a<|endoftext|><|endoftext|> b",
         "unassigned ͸\U000323b1꟒x", "-" * 5000, " " * 3000 + "x", "ab" * 4000, "漢字" * 2000, "word " * 60_000, "aB3$" * 3000, "�\x00"]


def test_ids_and_text_equal_the_library(spark, library):
    rows = [(i, text) for i, text in enumerate(TEXTS)] + [(None, "no id"), (1, "twice"), (1, "twice")]
    docs = spark.createDataFrame([(*row, 7, "x") for row in rows], "doc_id long, text string, n_tokens int, ids string")
    expected = []
    for i, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        expected.append((i, len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
                         hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest(), ids))
    got = [tuple(r) for r in token_streams.stream_token_ids(docs, PATH, keep_ids=True).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    assert token_streams.stream_token_ids(docs.limit(0), PATH).count() == 0


def test_lookahead_is_sufficient(own):
    """Long runs that real merges chain together: small windows must give the ids of one merge."""
    random.seed(2)
    merges = own.list
    tokens = list(merges.bytes_of.values())
    for kind in range(300):
        some = random.sample(tokens, random.choice([1, 2, 3, 8]))
        data = b"".join(random.choice(some) for _ in range(200))[:900]
        assert list(merges.stream(data, window=random.choice([1, 16, 128]))) == merges.merge(data)


def test_merging_many_runs_at_once(own):
    random.seed(4)
    tokens = list(own.list.bytes_of.values())
    runs = [b"".join(random.choices(tokens, k=random.randrange(1, 6))) for _ in range(2000)] + [b"a", b"-" * 300, b"a"]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in own.list.merge_all(runs)] == list(map(own.list.merge, runs))


@pytest.mark.parametrize("alphabet", [2, 3])
def test_lookahead_of_any_merge_list(alphabet):
    """Merge lists drawn at random chain far more often than real ones do."""
    random.seed(alphabet)
    for _ in range(150):
        names, merges = [*"abc"[:alphabet]], []
        for _ in range(random.randrange(1, 14)):
            left, right = random.choice(names), random.choice(names)
            if left + right not in names:
                merges.append([left, right])
                names.append(left + right)
        rest = [c for c in token_streams._byte_names() if c not in "abc"[:alphabet]]
        model = token_streams.MergeList({"vocab": {name: i for i, name in enumerate(names + rest)}, "merges": merges})
        for _ in range(20):
            data = "".join(random.choice(names) for _ in range(60)).encode()
            assert list(model.stream(data, window=1)) == model.merge(data)


def test_decoding_any_ids(own, library):
    random.seed(3)
    for _ in range(200):
        ids = [random.choice([random.randrange(50_257), random.randrange(256)]) for _ in range(40)]
        parts = np.split(np.array(ids), [3, 4, 20])
        assert "".join(own.decode(iter(parts))) == library.decode(ids, skip_special_tokens=False)


def test_other_tokenizers_are_refused(tmp_path):
    with open(tokenizer_file("word_bpe_49k.json"), "rb") as file, pytest.raises(ValueError):
        token_streams.StreamTokenizer(file.read())
    with open(PATH) as file:
        content = json.load(file)
    content["added_tokens"][0]["lstrip"] = True
    with pytest.raises(ValueError):
        token_streams.StreamTokenizer(json.dumps(content).encode())
