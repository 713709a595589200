"""A linear-chain conditional random field (CRF), vectorised over batches of sequences."""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from sparkmart.llm.batches import (
    lengths_to_offsets,
    segment_ids,
    positions_in_segments,
    count_segments_longer_than,
)

_TRAINING_STEPS = 60
_LEARNING_RATE = 0.15
_PENALTY = 2.0


class SparseFeatures(NamedTuple):
    """A sparse binary matrix in COO format: distinct word ``words[i]`` has feature ``ids[i]``."""

    words: np.ndarray
    ids: np.ndarray

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Sum each word's feature weights per label, returning a words-by-labels matrix."""
        return np.stack(
            [np.bincount(self.words, row[self.ids]) for row in weights], axis=1
        )

    def totals(self, word_values: np.ndarray, feature_count: int) -> np.ndarray:
        """Sum ``word_values`` over each feature's words, returning a labels-by-features matrix."""
        return np.stack(
            [
                np.bincount(self.ids, row[self.words], feature_count)
                for row in word_values
            ]
        )


class PackedSequences:
    """A time-major layout of word sequences, so one array operation advances them all by a step.

    Words are ordered by position in their sequence, then by descending sequence length.
    """

    def __init__(self, lengths: np.ndarray) -> None:
        starts = lengths_to_offsets(lengths)[np.argsort(-lengths, kind="stable")]
        batch_sizes = count_segments_longer_than(lengths)
        self.order = starts[positions_in_segments(batch_sizes)] + segment_ids(
            batch_sizes
        )
        self.steps = [
            (slice(prev, prev + size), slice(curr, curr + size))
            for (prev, curr), size in zip(
                pairwise(lengths_to_offsets(batch_sizes)), batch_sizes[1:]
            )
        ]


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, sequences: PackedSequences
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the marginal label probabilities per word and the expected transition counts."""
    emissions = np.exp(scores - scores.max(axis=1, keepdims=True))[sequences.order]
    exp_transitions = np.exp(transitions)
    ones = np.ones((len(exp_transitions), 1))

    # Rescale at every step to avoid underflow and overflow on long sequences.
    forward = emissions.copy()
    for prev, curr in sequences.steps:
        forward[curr] *= forward[prev] @ exp_transitions
        scale = forward[curr] @ ones
        forward[curr] /= scale
        emissions[curr] /= scale

    backward = np.ones_like(emissions)
    transition_sums = np.zeros_like(exp_transitions)
    for prev, curr in reversed(sequences.steps):
        weighted_backward = emissions[curr] * backward[curr]
        backward[prev] = weighted_backward @ exp_transitions.T
        transition_sums += forward[prev].T @ weighted_backward

    forward *= backward
    marginals = np.empty_like(forward)
    marginals[sequences.order] = forward / (forward @ ones)
    return marginals, transition_sums * exp_transitions


def fit(
    features: SparseFeatures,
    word_ids: np.ndarray,
    labels: np.ndarray,
    sequences: PackedSequences,
    shape: tuple[int, int],
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights (labels by features) and transitions with Adam on L2-penalised log-likelihood."""
    label_count, feature_count = shape
    one_hot = np.eye(label_count)[labels]
    packed_labels = one_hot[sequences.order]
    observed = sum(
        packed_labels[prev].T @ packed_labels[curr] for prev, curr in sequences.steps
    )

    parameters, first_moment, second_moment = np.zeros(
        (3, label_count, feature_count + label_count)
    )
    weights = parameters[:, :feature_count]
    transitions = parameters[:, feature_count:]
    for step in range(1, _TRAINING_STEPS + 1):
        marginals, expected = forward_backward(
            features.scores(weights)[word_ids], transitions, sequences
        )
        residuals = [np.bincount(word_ids, row) for row in (one_hot - marginals).T]
        gradient = np.hstack(
            [features.totals(residuals, feature_count), observed - expected]
        )
        gradient -= _PENALTY * parameters
        first_moment += 0.2 * (gradient - first_moment)
        second_moment += 0.1 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.8**step)
            / (np.sqrt(second_moment / (1 - 0.9**step)) + 1e-3)
        )
        parameters += _LEARNING_RATE * (1 - (step - 1) / _TRAINING_STEPS) * direction
    return weights.copy(), transitions.copy()
