"""Tests for n-best segmentation, checked against exhaustive search and SentencePiece."""

from __future__ import annotations

import struct
from collections import defaultdict
from itertools import product
from pathlib import Path
from random import Random

import pytest
from pytest import approx
from sentencepiece import SentencePieceProcessor

from sparkmart.llm import queries
from sparkmart.llm.piece_lattice import SCORE_UNIT, PieceVocabulary
from sparkmart.llm.pieces import decode_pieces, encode_pieces, explode_segmentations
from sparkmart.llm.tokens import tokenizer_path
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df


@pytest.fixture(scope="module")
def model_file() -> str:
    return tokenizer_path(queries.PIECE_MODEL)


def _collect_ranked_encodings(encoded_df) -> dict[int, list]:
    rows_by_doc = defaultdict(list)
    for row in sorted(explode_segmentations(encoded_df).collect()):
        rows_by_doc[row.doc_id].append(row)
        assert row.rank == len(rows_by_doc[row.doc_id])
    return rows_by_doc


def _compute_nbest_scores(
    vocabulary: PieceVocabulary, text: str, n_best: int
) -> list[float]:
    """Return the top `n_best` scores for the full text, keeping `n_best` at each character."""
    normalized = vocabulary.processor.normalize(text)
    best_scores = [[0]]
    for end in range(1, len(normalized) + 1):
        edges = {
            start: vocabulary.ids.get(normalized[start:end])
            for start in range(end)[-16:]
        }
        edges[end - 1] = edges[end - 1] or vocabulary.unknown
        candidates = [
            prefix_score + vocabulary.scores[piece_id]
            for start, piece_id in edges.items()
            if piece_id is not None
            for prefix_score in best_scores[start]
        ]
        best_scores.append(sorted(candidates, reverse=True)[:n_best])
    return [score * SCORE_UNIT for score in best_scores[-1]]


def _build_unigram_model(scores: dict[str, float]) -> bytes:
    """Serialize a synthetic unigram model in SentencePiece's protobuf format."""
    model = b""
    for name, score in {"<unk>": 0.0, **scores}.items():
        text = name.encode()
        piece_type = 2 if name == "<unk>" else 1
        piece = b"\x0a%c%b\x15%b\x18%c" % (
            len(text),
            text,
            struct.pack("<f", score),
            piece_type,
        )
        model += b"\x0a%c%b" % (len(piece), piece)
    return model


def test_nbest_segmentations_match_exhaustive_search(spark, corpus, model_file):
    texts = [row["text"] for row in corpus.values()][:25]
    texts += [
        "",
        " ",
        "a",
        "the the the the",
        "  two   gaps \n",
        "a" * 300,
        "𝔘 語\x00🙂x",
        "\n",
    ]
    vocabulary = PieceVocabulary(Path(model_file).read_bytes())
    actual = _collect_ranked_encodings(
        encode_pieces(make_documents_df(spark, enumerate(texts)), model_file, n_best=7)
    )
    for doc_id, text in enumerate(texts):
        rows = actual[doc_id]
        assert [row.score for row in rows] == _compute_nbest_scores(vocabulary, text, 7)
        assert len({tuple(row.ids) for row in rows}) == len(rows)
        for row in rows:
            assert vocabulary.processor.decode(row.ids) == text
            if not any(map(vocabulary.processor.is_byte, row.ids)):
                assert vocabulary.scores[row.ids].sum() * SCORE_UNIT == row.score


def test_unigram_model_scores_match_sentencepiece(spark, tmp_path):
    random = Random(12)
    pieces = [
        "".join(chars)
        for size in (1, 2, 3)
        for chars in product("▁abc", *["abc"] * (size - 1))
    ]
    (tmp_path / "model").write_bytes(
        _build_unigram_model({piece: -random.uniform(1, 9) for piece in pieces})
    )
    processor = SentencePieceProcessor(model_file=str(tmp_path / "model"))
    texts = ["".join(random.choices("abc ", k=30)) for _ in range(40)]
    actual = _collect_ranked_encodings(
        encode_pieces(
            make_documents_df(spark, enumerate(texts)), tmp_path / "model", n_best=9
        )
    )
    for doc_id, text in enumerate(texts):
        expected = [
            sum(processor.get_score(ids))
            for ids in processor.nbest_encode_as_ids(text, 9)
        ]
        assert [sum(processor.get_score(row.ids)) for row in actual[doc_id]] == approx(
            expected
        )
        assert [row.score for row in actual[doc_id]] == approx(expected)


def test_corpus_round_trips_losslessly(spark, small_dir, corpus, model_file):
    decoded_df = decode_pieces(
        queries.piece_segmentations(spark, small_dir), model_file
    )
    expected = [(doc_id, row["text"], True) for doc_id, row in corpus.items()]
    assert_same_rows(decoded_df.select("doc_id", "text", "is_lossless"), expected)


def test_handles_edge_case_rows_and_empty_input(spark, odd, nothing, model_file):
    decoded_df = decode_pieces(encode_pieces(odd, model_file, n_best=1), model_file)
    expected = [(doc_id, text or "", []) for doc_id, text in EDGE_CASE_ROWS]
    assert_same_rows(decoded_df.select("doc_id", "text", "alternatives"), expected)
    assert encode_pieces(nothing, model_file).isEmpty()
    encoded_df = encode_pieces(
        make_documents_df(spark, [(1, None), (2, "a▁b")]), model_file
    )
    assert_same_rows(
        encoded_df.select("doc_id", "is_lossless"), [(1, True), (2, False)]
    )


def test_decode_handles_null_special_and_invalid_ids(spark, model_file):
    lead_byte_id = 3 + 0xC3
    id_lists = [None, [], [1, 2], [lead_byte_id], [-1], [32_000], [None]]
    encoded_df = spark.createDataFrame(zip(id_lists), "ids array<int>").coalesce(1)
    decoded_df = decode_pieces(encoded_df, model_file)
    assert [row.text for row in decoded_df.collect()] == [
        None,
        "",
        "",
        "\ufffd",
        *["⁇ "] * 3,
    ]
