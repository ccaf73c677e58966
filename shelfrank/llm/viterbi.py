"""Vectorized Viterbi decoding for a batch of sequences."""

from __future__ import annotations

import numpy as np

from shelfrank.llm.ragged import lengths_to_offsets


def viterbi(
    emissions: np.ndarray,
    lengths: np.ndarray,
    transitions: np.ndarray,
    initial: np.ndarray,
    final: np.ndarray,
) -> np.ndarray:
    """Return the state at each step of the highest-scoring path, breaking ties by lowest state index.

    ``emissions`` has one row of state scores per step, for concatenated sequences of the given
    ``lengths``. ``transitions[a, b]`` is the score of the transition from state a to b.
    """
    longest_first = np.argsort(-lengths, kind="stable")[: np.count_nonzero(lengths)]
    offsets = lengths_to_offsets(lengths)[longest_first]
    lengths = lengths[longest_first]
    n_active = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))

    best_scores = emissions.astype(np.float64)
    backpointers = np.zeros(emissions.shape, np.uint8)
    best_scores[offsets] += initial
    for step in range(1, len(n_active)):
        idx = offsets[: n_active[step]] + step
        candidate_scores = best_scores[idx - 1, :, None] + transitions
        backpointers[idx] = candidate_scores.argmax(axis=1)
        best_scores[idx] += candidate_scores.max(axis=1)

    states = np.zeros(len(emissions), np.int64)
    last_idx = offsets + lengths - 1
    states[last_idx] = (best_scores[last_idx] + final).argmax(axis=1)
    for step in reversed(range(1, len(n_active))):
        idx = offsets[: n_active[step]] + step
        states[idx - 1] = backpointers[idx, states[idx]]
    return states
