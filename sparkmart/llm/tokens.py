"""Encode texts as token ids with a ``tokenizers`` vocabulary, tokenizing each distinct word once."""

from __future__ import annotations

import os
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from sparkmart.llm.batches import (
    to_list_array,
    to_python_list,
    concat_lists,
    lengths_to_offsets,
    split_words,
)

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

_REMEMBERED_BYTES = 16 * 2**20
_TEXT_BATCH_SIZE = 64
# A whitespace-sensitive tokenizer encodes this text differently as a whole than word by word.
_WHITESPACE_TEST_TEXT = " One two,  three's\t4 5\n\nsix-(7) \r\n élan . \x0b! \x0c語 "


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return str(Path(directory or os.environ[TOKENIZER_DIR_ENV_VAR], name))


class TextEncoder:
    """Produces the same token ids as tokenizing each full text, without adding special tokens.

    Many tokenizers discard whitespace and encode each word independently. For those, token ids are
    cached per word until the cache is full, and only cache misses are tokenized.
    """

    def __init__(self, definition: str) -> None:
        # Disable tokenizer parallelism by default, since each Spark task gets one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        text_ids = self._tokenize([_WHITESPACE_TEST_TEXT])
        word_ids = self._tokenize(_WHITESPACE_TEST_TEXT.split())
        self._ignores_spacing = text_ids.flatten() == word_ids.flatten()
        self._words = pa.array([], pa.string())
        self._ids = self._tokenize([])

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text."""
        if not self._ignores_spacing:
            return self._tokenize(to_python_list(texts))
        words = split_words(texts)
        return concat_lists(
            self._word_ids(words.distinct).take(words.index), words.counts
        )

    def _word_ids(self, words: pa.Array) -> pa.ListArray:
        # Build the hash table on the input words, the smaller side, and probe it with the cache.
        matches = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))

        ids = pa.concat_arrays([self._ids, self._tokenize(to_python_list(new_words))])
        if ids.nbytes + self._words.nbytes + new_words.nbytes <= _REMEMBERED_BYTES:
            self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        return ids.take(cache_indices)

    def _tokenize(self, texts: list[str]) -> pa.ListArray:
        ids = []
        for start in range(0, len(texts), _TEXT_BATCH_SIZE):
            batch = texts[start : start + _TEXT_BATCH_SIZE]
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            ids += [encoding.ids for encoding in encodings]
        lengths = np.fromiter(map(len, ids), np.int64)
        return to_list_array(
            np.fromiter(chain.from_iterable(ids), np.int32), lengths_to_offsets(lengths)
        )
