"""Batched forward-backward algorithm for linear-chain conditional random fields.

See Lafferty, McCallum and Pereira (ICML 2001). Sequences are concatenated and delimited by
``offsets``.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from ipcensus.llm.arrays import sizes_to_offsets, concat_ranges

# Lower bound on relative scores, so that a very unlikely label does not underflow to zero.
_MIN_SCORE = -30.0


class Posterior(NamedTuple):
    """Label marginals for each position, and the expected count of each transition."""

    labels: np.ndarray
    transitions: np.ndarray


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> Posterior:
    """Compute exact marginals from emission scores and transition scores.

    ``scores`` has one value per position and label, and ``transitions`` one per pair of labels.
    Positions are packed in time-major order, longest sequence first, so that the sequences still
    active at a time step form a contiguous slice.
    """
    lengths = np.diff(offsets)
    steps = concat_ranges(np.zeros_like(lengths), lengths)
    step_offsets = sizes_to_offsets(np.bincount(steps))
    packed_idx = step_offsets[steps] + np.repeat(
        np.argsort(np.argsort(-lengths)), lengths
    )

    def iter_adjacent_slices(step_range: range) -> Iterator[tuple[slice, slice]]:
        for step in step_range:
            prev_start, start, end = step_offsets[step : step + 3].tolist()
            yield slice(prev_start, prev_start + end - start), slice(start, end)

    transition_weights = np.exp(transitions - transitions.max()).astype(scores.dtype)
    ones = np.ones_like(transition_weights)
    emissions = np.empty_like(scores)
    emissions[packed_idx] = np.exp(
        np.maximum(scores - scores.max(axis=1)[:, None], _MIN_SCORE)
    )

    beliefs = emissions / (emissions @ ones)
    for prev, curr in iter_adjacent_slices(range(len(step_offsets) - 2)):
        unnormalized = beliefs[prev].dot(transition_weights) * emissions[curr]
        np.divide(unnormalized, unnormalized.dot(ones), out=beliefs[curr])

    # Backward pass: smooth each forward belief in place using the next position's posterior.
    counts = np.zeros(transition_weights.shape)
    for prev, curr in iter_adjacent_slices(range(len(step_offsets) - 2)[::-1]):
        forward = beliefs[prev]
        posterior_ratio = beliefs[curr] / forward.dot(transition_weights)
        counts += forward.T.dot(posterior_ratio)
        forward *= posterior_ratio.dot(transition_weights.T)
    return Posterior(beliefs[packed_idx], counts * transition_weights)
