"""SentencePiece encoding and decoding, with N-best segmentation of whole documents.

Pieces never span words, so a text's lattice is a concatenation of word lattices. The forward pass
runs once per distinct word in a chunk. Because words are segmented independently, the N best paths
through a text can differ only in the N - 1 words with the smallest score gap between their top two
segmentations. The backward search visits only those words and still returns the exact N best.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmart.llm.batches import (
    TokenizedTexts,
    to_binary_array,
    to_python_list,
    iter_chunks,
    concat_lists,
    lengths_to_offsets,
    broadcast_with_worker_cache,
)
from sparkmart.llm.columns import select_id_and_text
from sparkmart.llm.piece_lattice import (
    SCORE_UNIT,
    WORD_BOUNDARY_MARKER,
    Lattice,
    PieceVocabulary,
)

N_BEST = 4

_SCHEMA = (
    "doc_id bigint, ids array<int>, score double, is_lossless boolean, alternatives "
    "array<struct<score: double, edits: array<struct<start: int, length: int, ids: array<int>>>>>"
)
_EDIT_TYPE = pa.struct(
    [("start", pa.int32()), ("length", pa.int32()), ("ids", pa.list_(pa.int32()))]
)
_ALTERNATIVES_TYPE = pa.list_(
    pa.struct([("score", pa.float64()), ("edits", pa.list_(_EDIT_TYPE))])
)


def encode_pieces(
    documents: DataFrame, model_file: str, *, n_best: int = N_BEST
) -> DataFrame:
    """Return each ``doc_id`` with its best segmentation's ``ids`` and log probability ``score``.

    ``alternatives`` holds up to ``n_best - 1`` further segmentations, best first. Each has a
    ``score`` and ``edits`` relative to the best segmentation; an edit replaces ``length`` ids at
    ``start`` with its own ``ids``. Use ``explode_segmentations`` to expand them. Ties are broken
    deterministically, longer last piece first. ``is_lossless`` indicates whether the ids round-trip
    to the original text, which may fail if the model normalises it.

    Null text is treated as empty and has a single, empty segmentation. Texts are never truncated.
    Each input row produces one output row, regardless of its id or duplicates. Empty input returns
    no rows; extra columns are ignored.
    """
    if n_best < 1:
        raise ValueError(f"n_best must be positive, got {n_best}")
    vocabulary = broadcast_with_worker_cache(
        documents.sparkSession, Path(model_file).read_bytes(), PieceVocabulary
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            yield _encode_chunk(chunk, vocabulary(), n_best)

    return select_id_and_text(documents).mapInArrow(encode, _SCHEMA)


def explode_segmentations(encoded_df: DataFrame) -> DataFrame:
    """Return one row per segmentation with ``doc_id``, 1-based ``rank``, ``score`` and ``ids``."""

    def apply_edit(ids: Column, edit: Column) -> Column:
        suffix = F.slice(ids, edit["start"] + edit["length"] + 1, F.size(ids))
        return F.concat(F.slice(ids, 1, edit["start"]), edit["ids"], suffix)

    def expand_alternative(alternative: Column) -> Column:
        ids = F.aggregate(F.reverse(alternative["edits"]), F.col("ids"), apply_edit)
        return F.struct(alternative["score"].alias("score"), ids.alias("ids"))

    segmentations = F.concat(
        F.array(F.struct("score", "ids")),
        F.transform("alternatives", expand_alternative),
    )
    exploded_df = encoded_df.select(
        "doc_id", F.posexplode(segmentations).alias("place", "found")
    )
    return exploded_df.select("doc_id", (F.col("place") + 1).alias("rank"), "found.*")


def decode_pieces(encoded_df: DataFrame, model_file: str) -> DataFrame:
    """Decode each row's ``ids`` into a ``text`` column, replacing any existing one.

    A null array decodes to null and an empty array to an empty string. Control ids are skipped,
    null and out-of-range ids decode as the unknown piece, and invalid UTF-8 becomes U+FFFD.
    """
    vocabulary = broadcast_with_worker_cache(
        encoded_df.sparkSession, Path(model_file).read_bytes(), PieceVocabulary
    )

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return vocabulary().decode(ids)

    return encoded_df.withColumn("text", decode("ids"))


def _encode_chunk(
    chunk: pa.RecordBatch, vocabulary: PieceVocabulary, n_best: int
) -> pa.RecordBatch:
    words = _pretokenize(chunk["text"], vocabulary)
    lattice = Lattice(vocabulary, words.distinct)
    ids_by_word = lattice.ids.take(words.index)
    id_offsets = ids_by_word.offsets.to_numpy()
    word_offsets = lengths_to_offsets(words.counts)
    scores = np.diff(lengths_to_offsets(lattice.scores[words.index])[word_offsets])
    alternatives = [
        _find_alternative_segmentations(
            lattice, words.index[span], id_offsets[span], score, n_best - 1
        )
        for span, score in zip(
            map(slice, word_offsets, word_offsets[1:]), scores.tolist()
        )
    ]
    ids = concat_lists(ids_by_word, words.counts)
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"],
            "ids": ids,
            "score": scores * SCORE_UNIT,
            "is_lossless": pc.equal(vocabulary.decode(ids), chunk["text"]),
            "alternatives": pa.array(alternatives, _ALTERNATIVES_TYPE),
        }
    )


def _find_alternative_segmentations(
    lattice: Lattice,
    words: np.ndarray,
    id_offsets: np.ndarray,
    best_score: int,
    limit: int,
) -> list[tuple]:
    """Return (score, edits) for up to ``limit`` next-best segmentations of one text."""
    if not limit or not len(words):
        return []
    gaps = lattice.gaps[words]
    candidates = np.flatnonzero(gaps <= np.sort(gaps)[:limit][-1])
    selected = np.sort(candidates[np.argsort(gaps[candidates], kind="stable")[:limit]])
    starts = (id_offsets[selected] - id_offsets[0]).tolist()
    (_, best_path), *alternatives = lattice.best_paths(
        words[selected].tolist(), limit + 1
    )
    return [
        (
            (best_score - loss) * SCORE_UNIT,
            [
                (start, len(old), new)
                for start, old, new in zip(starts, best_path, path)
                if new != old
            ],
        )
        for loss, path in alternatives
    ]


def _pretokenize(texts: pa.Array, vocabulary: PieceVocabulary) -> TokenizedTexts:
    """Normalise texts with the model and split them before each run of word boundary markers."""
    normalised = list(
        map(vocabulary.processor.normalize, to_python_list(texts.cast(pa.binary())))
    )
    text_offsets = lengths_to_offsets(list(map(len, normalised)))
    buffer = np.frombuffer(b"".join(filter(None, normalised)), np.uint8)
    first, second, third = WORD_BOUNDARY_MARKER.encode()
    is_marker = (
        (buffer[:-2] == first) & (buffer[1:-1] == second) & (buffer[2:] == third)
    )
    marker_offsets = np.flatnonzero(is_marker)
    is_boundary = np.zeros(len(buffer) + 1, bool)
    is_boundary[marker_offsets] = True
    is_boundary[marker_offsets + len(WORD_BOUNDARY_MARKER.encode())] = False
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = to_binary_array(buffer, boundaries).dictionary_encode()
    counts = np.diff(np.searchsorted(boundaries, text_offsets))
    return TokenizedTexts(
        words.dictionary.cast(pa.string()), words.indices.to_numpy(), counts
    )
