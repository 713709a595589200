"""Tests for sequence packing, checked against the tokenizer's ids, and Hilbert curve ordering."""

from __future__ import annotations

import zlib
from collections import Counter
from itertools import pairwise, product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from sparkmart.llm import queries, tokens
from sparkmart.llm.hilbert import hilbert_keys
from sparkmart.llm.packing import assemble_sequences, pack_documents
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df


@pytest.fixture(scope="module")
def word_file() -> str:
    return tokens.tokenizer_path(queries.PACKING_TOKENIZER)


def _ids(tokenizer_file: str, texts: list[str | None]) -> list[list[int]]:
    encode = Tokenizer.from_file(tokenizer_file).encode_batch
    return [
        encoding.ids
        for encoding in encode([text or "" for text in texts], add_special_tokens=False)
    ]


def _validate_and_sort_pieces(pieces_df, sequence_length: int) -> list:
    """Assert that the pieces fill the sequences with no gaps or overlaps and return them sorted."""
    rows = sorted(pieces_df.collect(), key=lambda row: (row.sequence_id, row.offset))
    position = 0
    for row in rows:
        assert (row.sequence_id, row.offset) == divmod(position, sequence_length)
        assert 0 < row.length <= sequence_length - row.offset
        position += row.length
    return rows


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 5), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[keys.argsort()], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_word_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 15_000)
    random = Random(5)
    path = tokens.tokenizer_path(name)
    fragments = [
        *"ab É İΣ'.1\n\t\x0b\x1c\x00\u00a0\u0301\u2028語🙂",
        "'s",
        "<|endoftext|>",
        "word",
    ]
    encoder = tokens.TextEncoder(Tokenizer.from_file(path).to_str())
    for _ in range(4):
        texts = [
            "".join(random.choices(fragments, k=random.randrange(30)))
            for _ in range(150)
        ]
        assert encoder.encode(pa.array(texts)).to_pylist() == _ids(path, texts)


def test_every_corpus_token_is_packed_exactly_once(spark, small_dir, corpus, word_file):
    ids_by_doc = dict(
        zip(corpus, _ids(word_file, [row["text"] for row in corpus.values()]))
    )
    packed_counts = Counter()
    for row in _validate_and_sort_pieces(queries.packed_pieces(spark, small_dir), 4096):
        token_ids = np.array([*ids_by_doc[row.doc_id], 2], "<u4")
        assert (row.start, row.doc_tokens) == (
            packed_counts[row.doc_id],
            len(token_ids),
        )
        assert row.ids_crc32 == zlib.crc32(
            token_ids[row.start :][: row.length].tobytes()
        )
        packed_counts[row.doc_id] += row.length
    assert packed_counts == {doc_id: len(ids) + 1 for doc_id, ids in ids_by_doc.items()}


def test_packing_groups_by_topic_regardless_of_partitioning(spark, word_file):
    random = Random(6)
    words = ["".join(random.choices("abcdefghiklmnoprstu", k=4)) for _ in range(150)]
    topics = [words[start : start + 25] for start in range(0, 150, 25)]
    texts = [" ".join(random.choices(topics[i % 6], k=200)) for i in range(300)]
    docs_df = make_documents_df(spark, enumerate(texts))
    pieces = _validate_and_sort_pieces(pack_documents(docs_df, word_file, 2), 4096)
    assert np.mean([a.doc_id % 6 == b.doc_id % 6 for a, b in pairwise(pieces)]) > 0.85
    assert_same_rows(pack_documents(docs_df.repartition(2), word_file, 2), pieces)


def test_edge_case_rows_round_trip_through_assembled_sequences(odd, nothing, word_file):
    end_id = 70_000
    pieces_df = pack_documents(odd, word_file, end_id, sequence_length=64)
    expected = [
        [*ids, end_id] for ids in _ids(word_file, [text for _, text in EDGE_CASE_ROWS])
    ]
    sequences = sorted(assemble_sequences(pieces_df, 9, 64).collect())
    stream = (
        np.stack([np.frombuffer(row.ids, "<u4") for row in sequences]).ravel().tolist()
    )
    actual, offset = [], 0
    for row in _validate_and_sort_pieces(pieces_df, 64):
        if row.start == 0:
            actual.append(
                (row.doc_id, stream[offset : (offset := offset + row.doc_tokens)])
            )
    assert_same_rows(
        actual, [(row[0], ids) for row, ids in zip(EDGE_CASE_ROWS, expected)]
    )
    assert stream[offset:] == [9] * (-offset % 64)
    assert pack_documents(nothing, word_file, 2).isEmpty()
