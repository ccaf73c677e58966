"""Vectorised 64-bit hashing of words and sliding windows. Arithmetic wraps around at 2^64."""

from __future__ import annotations

import numpy as np

from shelfrank.llm.ragged import lengths_to_offsets, concat_ranges

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a 64-bit bijection in which every output bit depends on every input bit."""
    values = values + GOLDEN_GAMMA
    values ^= values >> 30
    values *= _MIX_FIRST
    values ^= values >> 27
    values *= _MIX_SECOND
    values ^= values >> 31
    return values


def sliding_64bit_words(
    data: np.ndarray, dtype: str = "<u8", beyond: int = 0
) -> np.ndarray:
    """Return the 64-bit word at each byte offset, including ``beyond`` offsets past the end. Pads with zeros."""
    padded = np.concatenate([data, np.zeros(beyond + 8, np.uint8)])
    return np.ndarray(len(data) + beyond, dtype, padded, strides=(1,))


def hash_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each non-empty byte slice in eight-byte blocks."""
    blocks = sliding_64bit_words(data)
    lengths = ends - starts

    def hash_blocks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        excess_bits = (8 * np.maximum(8 - remaining, 0)).astype(np.uint64)
        return mix64(
            mix64(blocks[offsets] << excess_bits) + remaining.astype(np.uint64)
        )

    hashes = hash_blocks(starts, lengths)
    long_idx = np.flatnonzero(lengths > 8)
    n_tail_blocks = (lengths[long_idx] - 1) // 8
    offsets = np.repeat(starts[long_idx], n_tail_blocks) + 8 * concat_ranges(
        1, n_tail_blocks
    )
    hashes[long_idx] += np.add.reduceat(
        hash_blocks(offsets, np.repeat(ends[long_idx], n_tail_blocks) - offsets),
        lengths_to_offsets(n_tail_blocks)[:-1],
    )
    return hashes


def rabin_karp(values: np.ndarray, width: int, base: int) -> np.ndarray:
    """Compute the rolling hash ``sum(values[i + j] * base^(width - 1 - j))`` of every window ``i``.

    ``base`` must be odd. Prefix sums replace the rolling update, so the cost is independent of ``width``.
    """
    if len(values) < width:
        return values[:0]
    powers = np.cumprod(np.full(len(values), base, np.uint64))
    inverse_powers = np.cumprod(np.full(len(values), pow(base, -1, 2**64), np.uint64))
    prefix_sums = np.concatenate(
        [np.zeros(1, np.uint64), np.cumsum(values * inverse_powers)]
    )
    return (prefix_sums[width:] - prefix_sums[:-width]) * powers[width - 1 :]


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Compute the minimum of every sliding window by repeatedly doubling the window width."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
