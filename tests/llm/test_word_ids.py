"""Word-wise token ids against the library's ids of whole texts; all texts are made up for these tests."""

import json

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lessonlake.llm import word_ids
from lessonlake.llm.common import tokenizer_file

PARTS = ["a", "B", "it's", "É", "é", "́", "Σ", "İ", "ß", "漢字", "42", "***", "\x01", "\x1c", "\x00", "\t", "\r\n", "\n",
         " ", "  ", " ", " ", "\u0085", "👍🏽", "<|endoftext|>", "<|ENDOFTEXT|>", "<|", "'", "s"]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def coder(request):
    with open(tokenizer_file(request.param), "rb") as file:
        model = file.read()
    return word_ids.text_encoder(model), Tokenizer.from_str(model.decode())


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(st.lists(st.sampled_from(PARTS), max_size=30).map("".join), max_size=4))
def test_ids_equal_the_library(coder, texts):
    encode, library = coder
    expected = [x.ids for x in library.encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encode(texts)] == expected


def test_many_words_are_forgotten_and_learnt_again(monkeypatch):
    monkeypatch.setattr(word_ids, "WORDS_KEPT", 50)
    with open(tokenizer_file("word_bpe_49k.json"), "rb") as file:
        model = file.read()
    library = Tokenizer.from_str(model.decode())
    encode = word_ids.text_encoder(model)
    for start in range(0, 2000, 400):
        text = " ".join(f"word{k} \x01x" for k in range(start, start + 400))
        assert np.frombuffer(next(iter(encode([text]))), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_words_in_use_are_not_learnt_again(monkeypatch):
    monkeypatch.setattr(word_ids, "WORDS_KEPT", 50)
    library = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    learnt = []

    def encode(texts):
        learnt.extend(texts)
        return library.encode_batch(texts, add_special_tokens=False)

    words = word_ids.WordIds(encode)
    for start in range(0, 400, 40):
        text = "river " + " ".join(f"word{k}" for k in range(start, start + 40))
        assert np.frombuffer(next(words.of([text])), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
    assert " ".join(learnt).split().count("river") == 1


def test_white_space_in_a_special_string_needs_whole_texts():
    with open(tokenizer_file("word_bpe_49k.json")) as file:
        model = json.load(file)
    model["added_tokens"].append({**model["added_tokens"][0], "id": 49408, "content": "end of"})
    encode = word_ids.text_encoder(json.dumps(model).encode())
    assert 49408 in np.frombuffer(next(iter(encode(["the end of it"]))), "<u4")
