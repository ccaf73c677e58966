"""NumPy implementation of a BiLSTM-CRF sequence tagger (Huang et al., 2015).

Tag 0 means "outside any span". The batch dimension is the last axis, and both directions are computed
in the same matrix multiplications: direction 0 is forward and direction 1 is backward.

Gates use the hard sigmoid activation and cell values use softsign, x / (1 + |x|). Both need only
basic arithmetic, so they are much cheaper than the logistic function and tanh.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from shelfrank.llm.ragged import (
    Ragged,
    run_start_mask,
    lengths_to_offsets,
    concat_ranges,
    rows_at,
)
from shelfrank.llm.viterbi import viterbi

PADDING = 0

_WINDOWS_PER_BATCH = 384
_TRAINING_WIDTH = 80
_TRAINING_BATCH_SIZE = 48
_LEARNING_RATE = 0.03
_GATE_SLOPE = 0.2
# Bounding the transition scores lets the decoder prove most symbols are "outside" without running Viterbi.
_MAX_TRANSITION = 1.0


class Network(NamedTuple):
    """Model parameters. ``gates`` maps each direction's hidden state, embedding and bias input to its four gates."""

    embedding: np.ndarray
    gates: np.ndarray
    readout: np.ndarray
    tag_bias: np.ndarray
    transitions: np.ndarray

    @classmethod
    def random(
        cls,
        n_symbols: int,
        n_tags: int,
        hidden: int = 16,
        embedded: int = 8,
        seed: int = 0,
    ) -> Network:
        """Create a randomly initialized network with a positive forget gate bias."""
        rng = np.random.default_rng(seed)
        input_size = hidden + embedded + 1
        gates = rng.normal(0, 0.5 / np.sqrt(input_size), (2, 4 * hidden, input_size))
        gates[:, hidden : 2 * hidden, -1] = 0.3 / _GATE_SLOPE
        embedding = rng.normal(0, 1, (embedded, n_symbols))
        readout = rng.normal(0, 0.2, (2, n_tags, hidden))
        params = (
            embedding,
            gates,
            readout,
            np.zeros((n_tags, 1)),
            np.zeros((n_tags, n_tags)),
        )
        return cls(*(param.astype(np.float32) for param in params))


class _LstmStep(NamedTuple):
    """Activations of one time step. ``gates`` holds the input, forget, output and candidate gates.

    The hidden state rows of ``inputs`` are updated in place, so they hold the new ``state``, not the previous one.
    """

    inputs: np.ndarray
    gates: np.ndarray
    cell: np.ndarray
    squashed_cell: np.ndarray
    state: np.ndarray


def train(
    network: Network, symbols: np.ndarray, tags: np.ndarray, steps: int, seed: int = 0
) -> Network:
    """Maximise the likelihood of ``tags`` with Adam, on random windows of one long sequence."""
    symbols, tags = (
        sliding_window_view(np.pad(seq, (0, _TRAINING_WIDTH)), _TRAINING_WIDTH)
        for seq in (symbols, tags)
    )
    rng, network = np.random.default_rng(seed), Network(
        *(param.copy() for param in network)
    )
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch_indices = rng.integers(len(symbols), size=_TRAINING_BATCH_SIZE)
        _, grads = loss_and_gradient(
            network, symbols[batch_indices].T, tags[batch_indices].T
        )
        learning_rate = _LEARNING_RATE * min(1.0, 3 * (1 - step / (steps + 1)))
        for param, grad, m, v in zip(network, grads, first_moments, second_moments):
            m += 0.1 * (grad - m)
            v += 0.02 * (grad**2 - v)
            param -= (
                learning_rate
                * m
                / (1 - 0.9**step)
                / (np.sqrt(v / (1 - 0.98**step)) + 1e-8)
            )
        np.clip(
            network.transitions,
            -_MAX_TRANSITION,
            _MAX_TRANSITION,
            out=network.transitions,
        )
    return network


def loss_and_gradient(
    network: Network, symbols: np.ndarray, tags: np.ndarray
) -> tuple[float, Network]:
    """Return the negative log-likelihood of ``tags`` and its gradient, for a batch with one window per column."""
    steps = [_LstmStep(*map(np.copy, step)) for step in _forward_pass(network, symbols)]
    states = np.stack([step.state for step in steps])
    loss, d_scores, d_transitions = _crf_gradient(
        _scores(network, states, symbols.shape), tags, network.transitions
    )

    d_direction_scores = np.stack([d_scores, d_scores[::-1]], axis=1)
    d_gates, d_embedded = _backpropagate(
        network, steps, network.readout.mT @ d_direction_scores
    )
    one_hot = np.eye(network.embedding.shape[1], dtype=states.dtype)[symbols]
    d_embedding = ((d_embedded[:, 0] + d_embedded[::-1, 1]) @ one_hot).sum(axis=0)
    d_readout = (d_direction_scores @ states.mT).sum(axis=0)
    return loss, Network(
        d_embedding,
        d_gates,
        d_readout,
        d_scores.sum(axis=(0, 2))[:, None],
        d_transitions,
    )


def decode(
    network: Network, sequences: Ragged, window: int, overlap: int
) -> tuple[np.ndarray, ...]:
    """Return the row, start, end and tag of every span on the Viterbi path of each full sequence.

    If "outside" outscores every other tag by more than any pair of transitions could offset, the
    best path must use it at that position. Running Viterbi only on the segments between such
    positions therefore gives the same path as decoding the full sequence.
    """
    transitions = network.transitions
    max_gain = (transitions - transitions[:, :1]).max(axis=0) + (
        transitions - transitions[:1]
    ).max(axis=1)
    positions = [np.empty(0, np.int64)]
    scores = [np.empty((0, len(max_gain)), np.float32)]
    for pos, blended in blended_scores(network, sequences, window, overlap):
        is_ambiguous = (pos >= 0) & (
            blended[0] <= (blended[1:] + max_gain[1:, None, None]).max(axis=0)
        )
        positions.append(pos[is_ambiguous])
        scores.append(blended[:, is_ambiguous].T)

    pos = np.concatenate(positions)
    row = rows_at(sequences.offsets, pos)
    is_boundary = run_start_mask(row) | run_start_mask(pos - np.arange(len(pos)))
    lengths = np.diff(np.flatnonzero(is_boundary), append=len(pos))
    tags = viterbi(
        np.concatenate(scores), lengths, transitions, transitions[0], transitions[:, 0]
    )
    is_boundary |= run_start_mask(tags)
    is_start = is_boundary & (tags > 0)
    is_end = np.roll(is_boundary, -1) & (tags > 0)
    pos = pos - sequences.offsets[row]
    return row[is_start], pos[is_start], pos[is_end] + 1, tags[is_start]


def blended_scores(
    network: Network, sequences: Ragged, window: int, overlap: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, per batch, a matrix of consecutive symbol indices (-1 for padding) and a matching score matrix per tag.

    The network runs on overlapping windows. Scores in an overlap are linearly interpolated, so each
    window has the least weight where it has the least context. A window never spans two sequences.
    """
    stride = window - overlap
    padded_offsets = stride * lengths_to_offsets(
        -(-(sequences.lengths + overlap) // stride)
    )
    padded = np.full(padded_offsets[-1] + window, PADDING, sequences.values.dtype)
    indices = np.full(padded_offsets[-1], -1, np.int32)
    positions = concat_ranges(padded_offsets[:-1] + overlap, sequences.lengths)
    padded[positions], indices[positions] = sequences.values, np.arange(len(positions))

    windows = sliding_window_view(padded, window)[: padded_offsets[-1] : stride]
    blend_weights = np.linspace(0, 1, overlap, dtype=np.float32)[:, None, None]
    tail_scores = np.zeros((overlap, len(network.transitions), 1), np.float32)
    for start in range(0, len(windows), _WINDOWS_PER_BATCH):
        batch = windows[start : start + _WINDOWS_PER_BATCH].T
        scores = _scores(
            network, (step.state for step in _forward_pass(network, batch)), batch.shape
        )
        tail_scores = np.concatenate([tail_scores[..., -1:], scores[stride:]], axis=2)
        scores[:overlap] += (1 - blend_weights) * (
            tail_scores[..., :-1] - scores[:overlap]
        )
        yield indices.reshape(-1, stride)[start : start + _WINDOWS_PER_BATCH], scores[
            :stride
        ].transpose(1, 2, 0)


def _forward_pass(network: Network, symbols: np.ndarray) -> Iterator[_LstmStep]:
    """Run both LSTM directions on a batch with one window per column. Each step overwrites the previous one.

    The two directions are adjacent in memory, so that every gate is one contiguous block.
    """
    hidden = network.readout.shape[2]
    embedded = network.embedding.take(symbols, axis=1).swapaxes(0, 1)
    sizes = network.gates.shape[2], 4 * hidden, hidden, hidden
    inputs, gates, cell, activation = (
        np.zeros((n, 2, symbols.shape[1]), embedded.dtype) for n in sizes
    )
    state, sigmoids, (in_gate, forget_gate, out_gate, candidate) = (
        inputs[:hidden],
        gates[: 3 * hidden],
        np.split(gates, 4),
    )
    step = _LstmStep(
        *(buffer.swapaxes(0, 1) for buffer in (inputs, gates, cell, activation, state))
    )
    inputs[-1] = 1
    # Fold the hard sigmoid's slope and offset into the weights, so each step only has to clip.
    weights = network.gates.copy()
    weights[:, : 3 * hidden] *= _GATE_SLOPE
    weights[:, : 3 * hidden, -1] += 0.5
    for forward_input, backward_input in zip(embedded, embedded[::-1]):
        inputs[hidden:-1, 0], inputs[hidden:-1, 1] = forward_input, backward_input
        np.matmul(weights, step.inputs, out=step.gates)
        sigmoids.clip(0, 1, out=sigmoids)
        candidate /= _softsign_divisor(candidate, out=activation)
        cell *= forget_gate
        cell += np.multiply(in_gate, candidate, out=activation)
        np.divide(cell, _softsign_divisor(cell, out=activation), out=activation)
        np.multiply(out_gate, activation, out=state)
        yield step


def _softsign_divisor(values: np.ndarray, out: np.ndarray) -> np.ndarray:
    return np.add(np.abs(values, out=out), 1, out=out)


def _softsign_derivative(activation: np.ndarray) -> np.ndarray:
    return (1 - np.abs(activation)) ** 2


def _gate_derivative(gate: np.ndarray) -> np.ndarray:
    return ((0 < gate) & (gate < 1)).astype(gate.dtype) * _GATE_SLOPE


def _scores(
    network: Network, states: Iterable[np.ndarray], shape: tuple[int, int]
) -> np.ndarray:
    """Compute emission scores for a batch of the given ``shape`` from both directions' hidden states."""
    scores = np.tile(network.tag_bias, (shape[0], 1, shape[1]))
    for step, state in enumerate(states):
        forward_scores, backward_scores = network.readout @ state
        scores[step] += forward_scores
        scores[-1 - step] += backward_scores
    return scores


def _backpropagate(
    network: Network, steps: list[_LstmStep], d_states: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Backpropagate hidden state gradients through time to the gate weights and each step's embedded symbols."""
    hidden = network.readout.shape[2]
    d_weights = np.zeros_like(network.gates)
    d_embedded = []
    d_state_next = 0
    d_cell = 0
    prev_steps = [_LstmStep(*map(np.zeros_like, steps[0])), *steps[:-1]]
    for step, prev_step, d_state in zip(steps[::-1], prev_steps[::-1], d_states[::-1]):
        in_gate, forget_gate, out_gate, candidate = step.gates.reshape(
            2, 4, hidden, -1
        ).swapaxes(0, 1)
        d_state = d_state + d_state_next
        d_cell = d_cell + d_state * out_gate * _softsign_derivative(step.squashed_cell)
        d_in_gate = d_cell * candidate * _gate_derivative(in_gate)
        d_forget_gate = d_cell * prev_step.cell * _gate_derivative(forget_gate)
        d_out_gate = d_state * step.squashed_cell * _gate_derivative(out_gate)
        d_candidate = d_cell * in_gate * _softsign_derivative(candidate)
        d_gates = np.concatenate(
            [d_in_gate, d_forget_gate, d_out_gate, d_candidate], axis=1
        )
        d_weights += (
            d_gates
            @ np.concatenate([prev_step.state, step.inputs[:, hidden:]], axis=1).mT
        )
        d_inputs = network.gates.mT @ d_gates
        d_state_next = d_inputs[:, :hidden]
        d_cell = d_cell * forget_gate
        d_embedded.append(d_inputs[:, hidden:-1])
    return d_weights, np.stack(d_embedded[::-1])


def _crf_gradient(
    scores: np.ndarray, tags: np.ndarray, transitions: np.ndarray
) -> tuple:
    """Compute the CRF loss and its score and transition gradients with the scaled forward-backward algorithm."""
    scores = scores - scores.max(axis=1, keepdims=True)
    exp_scores = np.exp(scores)
    exp_transitions = np.exp(transitions)
    forward = exp_scores.copy()
    backward = np.ones_like(exp_scores)
    scales = np.empty_like(exp_scores[:, :1])
    for step in range(len(scores)):
        if step:
            forward[step] *= exp_transitions.T @ forward[step - 1]
        scales[step] = forward[step].sum(axis=0)
        forward[step] /= scales[step]
    exp_scores /= scales
    for step in reversed(range(1, len(scores))):
        backward[step - 1] = exp_transitions @ (exp_scores[step] * backward[step])

    one_hot_tags = np.eye(len(exp_transitions), dtype=scores.dtype)[tags].mT
    observed_counts = (one_hot_tags[:-1] @ one_hot_tags[1:].mT).sum(axis=0)
    expected_counts = exp_transitions * (
        forward[:-1] @ (exp_scores * backward)[1:].mT
    ).sum(axis=0)
    loss = (
        np.log(scales).sum()
        - (scores * one_hot_tags).sum()
        - (transitions * observed_counts).sum()
    )
    return (
        float(loss),
        forward * backward - one_hot_tags,
        expected_counts - observed_counts,
    )
