"""Helpers for tasks that process Arrow batches of documents."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

Source = TypeVar("Source")
Built = TypeVar("Built")

# Approximate amount of text a task processes at a time. Larger documents are not split.
TARGET_CHUNK_BYTES = 4 * 2**20
_ROW_BYTES = 16
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def iter_chunks(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    limit: int = TARGET_CHUNK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into chunks with about ``limit`` bytes in ``column``."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        chunk_ids = np.cumsum(sizes + _ROW_BYTES, dtype=np.int64) // limit
        starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
        for start, stop in pairwise([*starts, len(batch)]):
            yield batch.slice(start, stop - start)
            # Workers are reused across tasks and would otherwise retain their peak memory.
            pa.default_memory_pool().release_unused()


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size below the target chunk size, unless it is already configured."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, TARGET_CHUNK_BYTES * 3 // 4)


def broadcast_with_worker_cache(
    spark: SparkSession, source: Source, build: Callable[[Source], Built]
) -> Callable[[], Built]:
    """Broadcast ``source`` and return a getter that caches ``build(source)`` in each worker."""
    broadcast = spark.sparkContext.broadcast({"source": source})

    def get_or_build() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = build(cache["source"])
        return cache["built"]

    return get_or_build


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words, so expensive operations run once per distinct word.

    Attributes:
        distinct: The vocabulary of unique words.
        index: Index into ``distinct`` for each word, in text order.
        counts: Number of words in each text.
    """

    distinct: pa.Array
    index: np.ndarray
    counts: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace."""
    parts = pc.ascii_split_whitespace(texts)
    is_word = pc.greater(pc.binary_length(parts.flatten()), 0)
    words = parts.flatten().filter(is_word).dictionary_encode()
    text_indices = pc.list_parent_indices(parts).filter(is_word).to_numpy()
    counts = np.bincount(text_indices, minlength=len(texts))
    return TokenizedTexts(words.dictionary, words.indices.to_numpy(), counts)


def to_python_list(values: pa.Array) -> list:
    """Convert a string or binary array to a list, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Join and pad words with spaces, returning the code points and the offsets of the spaces."""
    joined = " ".join(["", *to_python_list(words), ""])
    codes = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    return codes, lengths_to_offsets(pc.utf8_length(words).to_numpy() + 1)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment id of each element, given the segment lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def positions_in_segments(lengths: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each element within its segment."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def count_segments_longer_than(lengths: np.ndarray) -> np.ndarray:
    """Count the segments longer than ``n`` for each ``n`` in ``range(max(lengths))``."""
    return len(lengths) - np.cumsum(np.bincount(lengths))[:-1]


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def concat_lists(lists: pa.ListArray, counts: np.ndarray) -> pa.ListArray:
    """Concatenate consecutive lists in groups whose sizes are given by ``counts``."""
    return to_list_array(
        lists.values, lists.offsets.to_numpy()[lengths_to_offsets(counts)]
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack ``values``, split at ``offsets``, into a binary array, which Spark copies in bulk."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary_array(
    blobs: pa.Array | pa.ChunkedArray, dtype: np.typing.DTypeLike
) -> np.ndarray:
    """Unpack a column created by ``to_binary_array`` into a flat NumPy array."""
    return np.frombuffer(b"".join(to_python_list(blobs)), dtype)
