"""Token ids of whole texts from ``.json`` tokenizers, word by word where that gives the same ids."""

from __future__ import annotations

import functools
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORDS_KEPT = 1_000_000  # words whose ids a Python worker remembers, about 50 MB
TEXT_AT_ONCE = 1 << 22  # bytes of text whose words are looked up together
WORDS_AT_ONCE = 256  # new words that the library encodes as one text
MARK = "\x01"  # between them


class WordIds:
    """Ids of whole texts for a tokenizer that drops white space and never joins words across it.

    Each word is encoded by the library once and then looked up. New words are encoded in
    groups with a mark after each, whose id shows where the word ends. Known words and their
    ids are two Arrow arrays, which take a fraction of the memory of Python strings.
    """

    def __init__(self, encode: Callable[[list[str]], list]):
        self.encode = encode
        self.mark = encode([MARK])[0].ids[0]
        self.words = pa.array([], pa.large_string())
        self.ids = pa.array([], pa.large_binary())

    def _ids_of(self, words: list[str]) -> pa.Array:
        if any(MARK in word for word in words):
            return pa.array([np.asarray(x.ids, "<u4").tobytes() for x in self.encode(words)], pa.large_binary())
        groups = [f" {MARK} ".join([*words[k:k + WORDS_AT_ONCE], ""]) for k in range(0, len(words), WORDS_AT_ONCE)]
        ids = np.concatenate([np.empty(0, "<u4"), *(np.asarray(x.ids, "<u4") for x in self.encode(groups))])
        ends = np.flatnonzero(ids == self.mark)
        offsets = np.concatenate([[0], 4 * (ends - np.arange(len(ends)))]).astype(np.int64)
        return pa.Array.from_buffers(pa.large_binary(), len(words),
                                     [None, pa.py_buffer(offsets), pa.py_buffer(ids[ids != self.mark])])

    def of(self, texts: list[str]) -> Iterator[bytes]:
        """Little-endian 32-bit ids of each text; each different word is looked up once for all ``texts``."""
        split = pc.split_pattern(pc.replace_substring(pa.array(texts, pa.large_string()), "\n", " "), " ")
        placed = split.flatten().dictionary_encode()
        found = pc.index_in(placed.dictionary, value_set=self.words)
        new = placed.dictionary.filter(found.is_null())
        if len(self.words) + len(new) > WORDS_KEPT:  # keep those in use
            self.words, self.ids = (x.take(found.drop_null()) for x in (self.words, self.ids))
            found = pc.index_in(placed.dictionary, value_set=self.words)
        known = found.is_valid().to_numpy(zero_copy_only=False)
        rows = np.where(known, found.fill_null(0).to_numpy(), len(self.words) + np.cumsum(~known) - 1)
        self.words = pa.concat_arrays([self.words, new])
        self.ids = pa.concat_arrays([self.ids, self._ids_of(new.to_pylist())])
        ids = self.ids.take(pa.array(rows)).take(placed.indices)
        starts = np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy())]).astype(np.int64)
        edges = np.frombuffer(ids.buffers()[1], np.int64)[starts].tolist() if len(ids) else []
        return (ids.buffers()[2][first:end].to_pybytes() for first, end in zip(edges[:-1], edges[1:]))


@functools.lru_cache(maxsize=1)
def text_encoder(model: bytes) -> Callable[[list[str]], Iterator[bytes]]:
    """Function from texts to their little-endian 32-bit ids, for the content of a tokenizer file.

    Nothing is added, cut or padded; special strings in a text are handled as the library does
    by default. There is one encoder per Python worker, so its known words serve all of its tasks.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(model.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> list:
        return tokenizer.encode_batch_fast(texts, add_special_tokens=False)

    a, b, mark, blank, all_three = (x.ids for x in encode(["a", "b", MARK, " \n", f"a {MARK} \nb"]))
    spaced = any(set(token.content) & {" ", "\n"} for token in tokenizer.get_added_tokens_decoder().values())
    if blank or spaced or len(mark) != 1 or a + mark + b != all_three:
        return lambda texts: (np.asarray(x.ids, "<u4").tobytes() for x in encode(texts))
    return WordIds(encode).of
