"""Word segmentation lattices and N-best search for a SentencePiece vocabulary.

Nodes are character boundaries, and each matching piece is an edge. A forward Viterbi pass computes
the best score from the start to every node. A backward A* search uses that score as an exact
heuristic for the remaining path, so complete paths are produced strictly in score order
(Soong and Huang, "A tree-trellis based fast search for finding the N best sentence hypotheses").

Scores are fixed-point integers in units of ``SCORE_UNIT``, so sums and comparisons are exact.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from heapq import heappop, heappush, nsmallest

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from sparkmart.llm.batches import (
    to_list_array,
    to_python_list,
    code_points,
    lengths_to_offsets,
    count_segments_longer_than,
)

SCORE_UNIT = 2.0**-20
# SentencePiece's symbol for a space.
WORD_BOUNDARY_MARKER = "▁"
NO_ALTERNATIVE = np.iinfo(np.int64).max

# As in SentencePiece, an out-of-vocabulary character scores this much below the worst piece.
_UNKNOWN_PENALTY = 10
_NONE = -1
# Vectorization only pays off while more than this many words are still being processed.
_SMALL_BATCH_WORDS = 16


class PieceVocabulary:
    """A SentencePiece vocabulary indexed for suffix matching and decoding.

    Unigram model scores are log probabilities and are used directly. BPE models only provide
    ranks, which are converted to log probabilities using Zipf's law.

    Attributes:
        sizes: Length of each piece in characters; 1 for the unknown piece.
        scores: Score of each piece.
        shorter: Suffix link from each piece to its longest proper suffix in the vocabulary.
        edges: ``[size, score, shorter]`` for each piece, as Python ints.
    """

    def __init__(self, model: bytes) -> None:
        self.processor = processor = SentencePieceProcessor(model_proto=model)
        self.unknown = processor.unk_id()
        pieces = processor.id_to_piece(list(range(len(processor))))
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        self.ids = {
            piece: piece_id
            for piece_id, piece in enumerate(pieces)
            if not any(is_special(piece_id) for is_special in special_checks)
        }
        if any(
            re.search(f"[^{WORD_BOUNDARY_MARKER}]{WORD_BOUNDARY_MARKER}", piece)
            for piece in self.ids
        ):
            raise ValueError("Models whose pieces span several words are not supported")
        byte_ids = processor.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)])
        self._byte_ids = [] if self.unknown in byte_ids else byte_ids

        self.sizes = np.array(
            [len(piece) if piece in self.ids else 1 for piece in pieces]
        )
        self.scores = self._log_probabilities()
        self.shorter = np.array([self._next_shorter(piece) for piece in pieces])
        self.edges = np.stack([self.sizes, self.scores, self.shorter], axis=1).tolist()
        self._spellings = pa.array(
            map(self._spelling, range(len(pieces)), pieces), pa.binary()
        )
        self._index_endings()

    def longest_endings(self, codes: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
        """Return the longest piece ending at each character without overlapping ``boundaries``."""
        char_ids = self._letters[codes]
        char_ids[boundaries] = 0
        longest = np.full(len(codes), self.unknown)
        ends = np.flatnonzero(char_ids)
        states, depth = char_ids[ends].astype(np.int64), 1
        while len(ends):
            piece_ids = self._state_pieces[states]
            longest[ends[piece_ids != _NONE]] = piece_ids[piece_ids != _NONE]
            states = self._moves.get_indexer(states << 21 | char_ids[ends - depth]) + 1
            ends = ends[states > 0]
            states = states[states > 0]
            depth = depth + 1
        return longest

    def fallback(self, code_point: int) -> list[int]:
        """Encode an out-of-vocabulary character as byte ids if supported, else the unknown id."""
        if not self._byte_ids:
            return [self.unknown]
        return [self._byte_ids[byte] for byte in chr(code_point).encode()]

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text. Null and out-of-range ids map to the unknown piece."""
        flat_ids = ids.flatten().fill_null(self.unknown).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self.sizes)), flat_ids, self.unknown
        )
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        joined = pc.binary_join(
            to_list_array(self._spellings.take(flat_ids), offsets), b""
        )
        dummy_prefix = (
            b" "
            if self.processor.normalize("a").startswith(WORD_BOUNDARY_MARKER)
            else b""
        )
        trimmed = (text.removeprefix(dummy_prefix) for text in to_python_list(joined))
        texts = [text.decode(errors="replace") for text in trimmed]
        return pc.if_else(ids.is_valid(), pa.array(texts, pa.string()), None)

    def _log_probabilities(self) -> np.ndarray:
        piece_ids = list(self.ids.values())
        model_scores = np.array(self.processor.get_score(piece_ids))
        if (model_scores == model_scores.round()).all():
            weights = 1 / (np.argsort(np.argsort(-model_scores, kind="stable")) + 1)
            model_scores = np.log(weights / weights.sum())
        scores = np.full(len(self.processor), model_scores.min() - _UNKNOWN_PENALTY)
        scores[piece_ids] = model_scores
        return np.round(scores / SCORE_UNIT).astype(np.int64)

    def _next_shorter(self, piece: str) -> int:
        if piece not in self.ids or len(piece) == 1:
            return _NONE
        suffixes = (piece[start:] for start in range(1, len(piece)))
        return next(
            (self.ids[suffix] for suffix in suffixes if suffix in self.ids),
            self.unknown,
        )

    def _spelling(self, piece_id: int, piece: str) -> bytes:
        if self.processor.is_byte(piece_id):
            return bytes([int(piece[1:-1], 16)])
        text = (
            piece.replace(WORD_BOUNDARY_MARKER, " ")
            if piece in self.ids
            else self.processor.decode([piece_id])
        )
        return text.encode()

    def _index_endings(self) -> None:
        """Build a trie of reversed pieces, using character ids as the first-level states."""
        char_ids = {char: i for i, char in enumerate(sorted(set("".join(self.ids))), 1)}
        transitions = {char_id: char_id for char_id in char_ids.values()}
        state_to_piece = {}
        for piece, piece_id in self.ids.items():
            state = 0
            for char in reversed(piece):
                state = transitions.setdefault(
                    state << 21 | char_ids[char], len(transitions) + 1
                )
            state_to_piece[state] = piece_id
        self._letters = np.zeros(0x110000, np.int32)
        self._letters[list(map(ord, char_ids))] = list(char_ids.values())
        self._moves = pd.Index(list(transitions))
        self._state_pieces = np.full(len(transitions) + 1, _NONE)
        self._state_pieces[list(state_to_piece)] = list(state_to_piece.values())


class Lattice:
    """Segmentation lattices for a batch of words, with the forward Viterbi pass precomputed.

    Attributes:
        ids: Piece ids of each word's best segmentation.
        scores: Score of each word's best segmentation.
        gaps: Score margin between each word's top two segmentations, or ``NO_ALTERNATIVE``.
    """

    def __init__(self, vocabulary: PieceVocabulary, words: pa.Array) -> None:
        self._vocabulary = vocabulary
        # Node i is the boundary after character i; a word starts at the preceding space's node.
        self._codes, spaces = code_points(words)
        self._starts = spaces[:-1]
        self._ends = spaces[1:] - 1
        self._longest = vocabulary.longest_endings(self._codes, spaces)
        self._best, last_pieces, margins = self._forward()

        nodes = self._best_nodes(last_pieces)
        offsets = np.searchsorted(nodes, spaces)
        self.ids = self._with_fallbacks(last_pieces[nodes], self._codes[nodes], offsets)
        self.scores = self._best[self._ends]
        self.gaps = np.minimum.reduceat(margins[nodes], offsets[:-1])

    def best_paths(
        self, words: Sequence[int], count: int
    ) -> Iterator[tuple[int, list[list[int]]]]:
        """Yield the top ``count`` paths through ``words`` as (score loss, piece ids per word).

        Loss is relative to the first path, which matches ``ids``. Ties are broken in favour of the
        hypothesis closest to completion, so they add no search work.
        """
        nodes, word_indices = [], []
        for word_index, word in enumerate(words):
            nodes += range(self._starts[word], self._ends[word] + 1)
            word_indices += [word_index] * (len(nodes) - len(word_indices))
        longest = self._longest[nodes].tolist()
        best_scores = self._best[nodes].tolist()
        edges = self._vocabulary.edges
        unknown_id = self._vocabulary.unknown

        # Each hypothesis is (final loss, node position, tie-breaker, linked list of pieces).
        heap = [(0, len(nodes) - 1, 0, None)]
        push_count = 0
        while heap and count:
            if len(heap) > 16 * count:
                # The heuristic is exact, so pruning to the top `count` hypotheses is safe.
                heap = nsmallest(count, heap)
            loss, pos, _, path = heappop(heap)
            if pos and word_indices[pos] != word_indices[pos - 1]:
                pos -= 1
            piece_id = longest[pos] if pos else _NONE
            while piece_id != _NONE:
                size, score, suffix_id = edges[piece_id]
                push_count += 1
                edge_loss = best_scores[pos] - score - best_scores[pos - size]
                heappush(
                    heap,
                    (loss + edge_loss, pos - size, push_count, (piece_id, pos, path)),
                )
                piece_id = suffix_id
            if not pos:
                ids = [[] for _ in words]
                while path:
                    piece_id, end, path = path
                    if piece_id == unknown_id:
                        ids[word_indices[end]] += self._vocabulary.fallback(
                            self._codes[nodes[end]]
                        )
                    else:
                        ids[word_indices[end]].append(piece_id)
                yield loss, ids
                count -= 1

    def _forward(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compute each node's Viterbi score, best incoming piece, and margin over the runner-up."""
        sizes = self._vocabulary.sizes
        scores = self._vocabulary.scores
        best_scores = np.zeros(len(self._codes), np.int64)
        last_pieces = self._longest.copy()
        margins = np.full(len(best_scores), NO_ALTERNATIVE)
        lengths = self._ends - self._starts
        starts_by_length = self._starts[np.argsort(-lengths, kind="stable")]
        active_counts = count_segments_longer_than(lengths)
        vectorized_steps = int((active_counts > _SMALL_BATCH_WORDS).sum())
        for step, num_active in enumerate(active_counts[:vectorized_steps], 1):
            nodes = starts_by_length[:num_active] + step
            piece_ids = self._longest[nodes]
            best_scores[nodes] = (
                best_scores[nodes - sizes[piece_ids]] + scores[piece_ids]
            )
            while (
                has_suffix := (piece_ids := self._vocabulary.shorter[piece_ids])
                != _NONE
            ).any():
                nodes = nodes[has_suffix]
                piece_ids = piece_ids[has_suffix]
                gains = (
                    best_scores[nodes - sizes[piece_ids]]
                    + scores[piece_ids]
                    - best_scores[nodes]
                )
                is_better = gains > 0
                margins[nodes] = np.where(
                    is_better, gains, np.minimum(margins[nodes], -gains)
                )
                best_scores[nodes[is_better]] += gains[is_better]
                last_pieces[nodes[is_better]] = piece_ids[is_better]
        for word in np.flatnonzero(lengths > vectorized_steps):
            for node in range(
                self._starts[word] + vectorized_steps + 1, self._ends[word] + 1
            ):
                best_scores[node], last_pieces[node], margins[node] = (
                    self._best_arrival(node, best_scores)
                )
        return best_scores, last_pieces, margins

    def _best_arrival(self, node: int, best_scores: np.ndarray) -> tuple[int, int, int]:
        """Run the forward Viterbi step for a single node."""
        candidates = []
        piece_id = self._longest.item(node)
        while piece_id != _NONE:
            size, score, suffix_id = self._vocabulary.edges[piece_id]
            candidates.append((best_scores.item(node - size) + score, size, piece_id))
            piece_id = suffix_id
        (best_score, _, last_piece), *others = sorted(candidates, reverse=True)
        return (
            best_score,
            last_piece,
            best_score - others[0][0] if others else NO_ALTERNATIVE,
        )

    def _best_nodes(self, last_pieces: np.ndarray) -> np.ndarray:
        """Backtrack through the best segmentations and return their pieces' end nodes in order."""
        on_best_path = np.zeros(len(last_pieces), bool)
        nodes, starts = self._ends, self._starts
        while len(nodes):
            on_best_path[nodes] = True
            nodes = nodes - self._vocabulary.sizes[last_pieces[nodes]]
            nodes, starts = nodes[nodes > starts], starts[nodes > starts]
        return np.flatnonzero(on_best_path)

    def _with_fallbacks(
        self, piece_ids: np.ndarray, codes: np.ndarray, offsets: np.ndarray
    ) -> pa.ListArray:
        is_unknown = piece_ids == self._vocabulary.unknown
        unknown_codes, inverse = np.unique(codes[is_unknown], return_inverse=True)
        fallback_ids = pa.array(
            map(self._vocabulary.fallback, unknown_codes), pa.list_(pa.int32())
        )
        fallback_ids = fallback_ids.take(inverse)
        id_counts = np.ones(len(piece_ids), np.int64)
        id_counts[is_unknown] = fallback_ids.value_lengths().to_numpy()
        ids = np.repeat(piece_ids, id_counts).astype(np.int32)
        ids[np.repeat(is_unknown, id_counts)] = fallback_ids.flatten().to_numpy()
        return to_list_array(ids, lengths_to_offsets(id_counts)[offsets])
