"""Pack documents into training sequences, placing similar documents next to each other.

1. Tokenize each document once, feature-hash its token ids into a count vector, and reduce that to
   a few dimensions by random projection. The Hilbert key of the resulting point is the sort key.
2. Range-partition and sort the documents by that key, balancing partitions by token count.
3. Concatenate the sorted documents and split them at sequence boundaries. Only the final sequence
   needs padding, and the result is independent of the input partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sparkmart.llm.batches import (
    to_binary_array,
    from_binary_array,
    iter_chunks,
    lengths_to_offsets,
    segment_ids,
    broadcast_with_worker_cache,
    positions_in_segments,
    set_default_arrow_batch_size,
)
from sparkmart.llm.columns import select_id_and_text
from sparkmart.llm.hilbert import hilbert_keys
from sparkmart.llm.histogram_sort import histogram_sort
from sparkmart.llm.tokens import TextEncoder
from sparkmart.sources.scratch import materialize

SEQUENCE_LENGTH = 4096
DIMENSIONS = 6
# Token ids are output as little-endian uint32 so that a trainer can memory-map them.
ID_TYPE = np.dtype("<u4")

_VECTOR_BITS = 10
_VECTOR_BATCH_SIZE = 256
_KEY_BITS = 60
_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, "
    "offset bigint, curve_key bigint, ids binary"
)


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    *,
    sequence_length: int = SEQUENCE_LENGTH,
    dimensions: int = DIMENSIONS,
    seed: int = 0,
) -> DataFrame:
    """Pack documents into sequences, returning one row per document piece within a sequence.

    The columns are ``doc_id``, ``start`` (the piece's token offset in the document), ``length``,
    ``doc_tokens``, ``sequence_id`` and ``offset`` (both 0-based with no gaps), ``curve_key`` and
    ``ids``.

    ``end_id`` is appended to every document and is the only token for null or empty text. Long
    documents span multiple sequences. Hilbert key ties are broken by ``doc_id``, nulls first, and
    duplicate rows are packed each time. Empty input returns no rows; extra columns are ignored.
    """
    if sequence_length < 1 or end_id < 0 or not 1 <= dimensions <= _KEY_BITS:
        raise ValueError("sequence_length, end_id or dimensions is out of range")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    max_id = max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    # Store and shuffle token ids using the smallest dtype that fits the vocabulary.
    storage_dtype = np.min_scalar_type(max_id)
    set_default_arrow_batch_size(documents.sparkSession)
    encoder = broadcast_with_worker_cache(
        documents.sparkSession, tokenizer_json, TextEncoder
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            ids = encoder().encode(chunk["text"])
            lengths = ids.value_lengths().to_numpy().astype(np.int64)
            flat_ids = ids.flatten().to_numpy().astype(storage_dtype)
            terminated_ids = np.insert(flat_ids, lengths.cumsum(), end_id)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "curve_key": compute_document_hilbert_keys(ids, dimensions, seed),
                    "doc_tokens": lengths + 1,
                    "ids": to_binary_array(
                        terminated_ids, lengths_to_offsets(lengths + 1)
                    ),
                }
            )

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "ids"):
            yield _split_at_sequence_boundaries(chunk, storage_dtype, sequence_length)

    schema = "doc_id bigint, curve_key bigint, doc_tokens bigint, ids binary"
    tokenized_df = materialize(
        select_id_and_text(documents).mapInArrow(tokenize, schema)
    )
    sorted_df = histogram_sort(
        tokenized_df, ["curve_key", "doc_id"], F.col("doc_tokens")
    )
    return sorted_df.select("row.*", "weight_before").mapInArrow(
        split_documents, _PIECE_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int = 0, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return one row per ``sequence_id`` with its padded ``ids``, ``doc_ids`` and ``lengths``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padding = F.lit(np.array(pad_id, ID_TYPE).tobytes())
    return sequences.select(
        "sequence_id",
        F.rpad(ids, sequence_length * ID_TYPE.itemsize, padding).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
    )


def compute_document_hilbert_keys(
    ids: pa.ListArray, dimensions: int, seed: int
) -> np.ndarray:
    """Compute each document's Hilbert key from a random projection of its hashed token counts."""
    projection = np.random.default_rng(seed).standard_normal(
        (2**_VECTOR_BITS, dimensions)
    )
    # Mean-centring cancels the uniform background counts that accumulate in long documents.
    projection -= projection.mean(axis=0)
    starts = range(0, len(ids), _VECTOR_BATCH_SIZE)
    points = [
        _unit_vectors(ids.slice(start, _VECTOR_BATCH_SIZE)) @ projection
        for start in starts
    ]
    # Coordinates are roughly standard normal; this sigmoid spreads them evenly over the grid.
    quantiles = (np.tanh(0.85 * np.concatenate(points)) + 1) / 2
    bits = _KEY_BITS // dimensions
    return hilbert_keys(
        np.minimum((quantiles * 2**bits).astype(np.int64), 2**bits - 1), bits
    )


def _unit_vectors(ids: pa.ListArray) -> np.ndarray:
    """Return the square root of each document's relative token frequency per hash bucket."""
    golden_ratio = np.uint32(0x9E3779B1)
    buckets = (
        ids.flatten().to_numpy().astype(np.uint32) * golden_ratio >> 32 - _VECTOR_BITS
    )
    lengths = ids.value_lengths().to_numpy()
    flat_indices = segment_ids(lengths) << _VECTOR_BITS | buckets
    counts = np.bincount(flat_indices, minlength=len(ids) << _VECTOR_BITS).reshape(
        len(ids), -1
    )
    return np.sqrt(counts / np.maximum(lengths, 1)[:, None])


def _split_at_sequence_boundaries(
    chunk: pa.RecordBatch, storage_dtype: np.dtype, sequence_length: int
) -> pa.RecordBatch:
    doc_starts = chunk["weight_before"].to_numpy()
    doc_ends = doc_starts + chunk["doc_tokens"].to_numpy()
    piece_counts = (doc_ends - 1) // sequence_length - doc_starts // sequence_length + 1
    doc_indices = segment_ids(piece_counts)
    sequence_ids = doc_starts[doc_indices] // sequence_length + positions_in_segments(
        piece_counts
    )
    piece_starts = np.maximum(doc_starts[doc_indices], sequence_ids * sequence_length)
    lengths = (
        np.minimum(doc_ends[doc_indices], (sequence_ids + 1) * sequence_length)
        - piece_starts
    )
    ids = from_binary_array(chunk["ids"], storage_dtype).astype(ID_TYPE)
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"].take(doc_indices),
            "start": piece_starts - doc_starts[doc_indices],
            "length": lengths,
            "doc_tokens": chunk["doc_tokens"].take(doc_indices),
            "sequence_id": sequence_ids,
            "offset": piece_starts % sequence_length,
            "curve_key": chunk["curve_key"].take(doc_indices),
            "ids": to_binary_array(ids, lengths_to_offsets(lengths)),
        }
    )
