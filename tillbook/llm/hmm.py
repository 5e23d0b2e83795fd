"""The scaled forward-backward algorithm for a hidden Markov model, vectorised over sequences.

All sequences are processed in lockstep, so the longest one determines the number of array
operations. To keep that small, long sequences are split into segments. The result is still exact:
each segment is first reduced to a transfer matrix, and chaining these gives the forward and
backward variables at every segment boundary.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tillbook.llm.words import lengths_to_offsets, positions_in_segment

SEGMENT_LENGTH = 512
# This many probabilities can be multiplied without underflowing a double.
_STEPS_PER_RESCALE = 8


@dataclass(frozen=True)
class HiddenMarkovModel:
    """Start, transition and emission probabilities, indexed by state."""

    start: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    def log10_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the log10 likelihood of each sequence, marginalised over all state paths."""
        segments = _Segments(self, symbols, offsets)
        totals = np.zeros(len(segments.sequence))
        for _, scale in self._forward(segments):
            totals[: len(scale)] += np.log10(scale)
        return np.bincount(segments.sequence, totals, len(offsets) - 1)

    def expected_counts(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the expected start, transition and emission counts, with one row per state."""
        segments = _Segments(self, symbols, offsets)
        posteriors = [posterior for posterior, _ in self._forward(segments)]
        backward = segments.ahead
        has_next = ~segments.is_last
        transition_sums = np.zeros_like(self.transitions)
        for posterior, observed in zip(reversed(posteriors), reversed(segments.steps)):
            active = slice(len(observed))
            beta = self.transitions @ backward[:, active]
            normaliser = 1 / np.einsum("sn,sn->n", posterior, beta)
            transition_sums += (posterior * (normaliser * has_next[active])) @ backward[
                :, active
            ].T
            beta *= normaliser
            posterior *= beta
            np.multiply(
                beta, self.emissions.take(observed, axis=1), out=backward[:, active]
            )
            has_next[active] = True
        observed = np.concatenate(segments.steps)
        n_symbols = self.emissions.shape[1]
        emission_counts = [
            np.bincount(observed, np.concatenate(state), n_symbols)
            for state in zip(*posteriors)
        ]
        start_counts = posteriors[0] @ segments.is_first
        return np.column_stack(
            [
                start_counts,
                transition_sums * self.transitions,
                np.stack(emission_counts),
            ]
        )

    def transfer_matrices(self, steps: list[np.ndarray]) -> np.ndarray:
        """Return P(symbols, next state | first state) for each segment, up to a scale factor."""
        n_states = len(self.start)
        n_segments = len(steps[0]) if steps else 0
        product = np.repeat(np.eye(n_states)[:, :, None], n_segments, axis=2)
        matrices = product.copy()
        for step, observed in enumerate(steps):
            n_active = len(observed)
            matrices[:, :, n_active : product.shape[2]] = product[:, :, n_active:]
            product = (
                product[:, :, :n_active]
                * self.emissions.take(observed, axis=1)[:, None]
            )
            product = (self.transitions.T @ product.reshape(n_states, -1)).reshape(
                product.shape
            )
            if step % _STEPS_PER_RESCALE == 0:
                product /= product.sum(axis=(0, 1))
        matrices[:, :, : product.shape[2]] = product
        return matrices.T

    def _forward(
        self, segments: "_Segments"
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield P(state | symbols so far) and P(symbol | previous symbols) for each step."""
        predicted = segments.entering
        for observed in segments.steps:
            alpha = self.emissions.take(observed, axis=1)
            alpha *= predicted[:, : len(observed)]
            scale = alpha.sum(axis=0)
            alpha /= scale
            predicted = self.transitions.T @ alpha
            yield alpha, scale


class _Segments:
    """Segments of non-empty sequences, sorted longest first so the active ones form a prefix.

    `steps[t]` holds the symbols at position t. `entering` is the distribution of a segment's first
    state given all earlier symbols, and `ahead` is the likelihood of all later symbols given the
    state that follows the segment.
    """

    def __init__(
        self, model: HiddenMarkovModel, symbols: np.ndarray, offsets: np.ndarray
    ):
        segment_counts = -(-np.diff(offsets) // SEGMENT_LENGTH)
        sequence_ids = np.repeat(np.arange(len(segment_counts)), segment_counts)
        positions = positions_in_segment(lengths_to_offsets(segment_counts))
        starts = offsets[sequence_ids] + positions * SEGMENT_LENGTH
        lengths = np.minimum(offsets[sequence_ids + 1] - starts, SEGMENT_LENGTH)
        order = np.argsort(-lengths, kind="stable")

        forward = np.tile(model.start, (len(order), 1))
        backward = np.ones_like(forward)
        split_segments = order[segment_counts[sequence_ids[order]] > 1]
        matrices = model.transfer_matrices(
            _group_symbols_by_step(
                symbols, starts[split_segments], lengths[split_segments]
            )
        )
        matrix_by_segment = dict(zip(split_segments.tolist(), matrices))
        continuations = np.flatnonzero(positions).tolist()
        for segment in continuations:
            predicted = forward[segment - 1] @ matrix_by_segment[segment - 1]
            forward[segment] = predicted / predicted.sum()
        for segment in reversed(continuations):
            likelihood = matrix_by_segment[segment] @ backward[segment]
            backward[segment - 1] = likelihood / likelihood.sum()

        self.steps = _group_symbols_by_step(symbols, starts[order], lengths[order])
        self.sequence = sequence_ids[order]
        self.is_first = positions[order] == 0
        self.is_last = positions[order] == segment_counts[self.sequence] - 1
        self.entering = forward[order].T.copy()
        self.ahead = backward[order].T.copy()


def _group_symbols_by_step(
    symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> list[np.ndarray]:
    active_counts = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
    return [
        symbols[starts[:n_active] + step].astype(np.intp)
        for step, n_active in enumerate(active_counts)
    ]
