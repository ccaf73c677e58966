"""Blockwise suffix sorting with a difference cover (Kärkkäinen, 2007), for the text of one task.

For any two positions, some shift smaller than the period moves both onto the cover. Once the
suffixes on the cover are ranked, two suffixes that match for a full period can be ordered with one
lookup, regardless of their common prefix length. Buckets can therefore be sorted one at a time,
keeping only the sample ranks and one bucket's keys in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from shelfrank.llm.hashing import sliding_64bit_words
from shelfrank.llm.ragged import run_start_mask

PERIOD = 64
# Every residue modulo the period is the difference of two of these.
COVER = (0, 1, 2, 5, 14, 16, 34, 42, 59)

_ON_COVER = np.isin((np.arange(PERIOD)[:, None] + np.arange(PERIOD)) % PERIOD, COVER)
_SHIFT = (_ON_COVER[:, None, :] & _ON_COVER[None, :, :]).argmax(axis=2)
_PLACE_IN_COVER = np.cumsum(_ON_COVER[0]) - 1
_SAMPLES_PER_SPLITTER = 32


class SuffixSorter:
    """Sorts selected suffixes of a byte string. A suffix that is a prefix of another sorts first."""

    def __init__(self, text: np.ndarray):
        self._size = len(text)
        self._loads = sliding_64bit_words(text, ">u8", beyond=3 * PERIOD)
        self._sample_ranks = self._rank_sample()

    def sorted_buckets(
        self, positions: np.ndarray, bucket_size: int, prefix_len: int = 8
    ) -> Iterator[np.ndarray]:
        """Yield the suffix array of ``positions`` in consecutive buckets of about ``bucket_size`` suffixes.

        Suffixes that share their first ``min(prefix_len, 8)`` bytes are in the same bucket.
        """
        keys = self._bytes_at(positions, prefix_len)
        step = max(1, bucket_size // _SAMPLES_PER_SPLITTER)
        splitters = np.unique(np.sort(keys[::step])[:: bucket_size // step])
        bucket_ids = np.searchsorted(splitters, keys, side="right").astype(
            np.min_scalar_type(len(splitters))
        )
        for bucket_id in np.flatnonzero(np.bincount(bucket_ids)):
            ordering = self._sort_by_period(positions[bucket_ids == bucket_id])
            self._settle_ties(ordering)
            yield ordering.positions

    def agree(self, left: np.ndarray, right: np.ndarray, length: int) -> np.ndarray:
        """Return whether the ``length`` bytes at each pair of ``left`` and ``right`` positions are equal."""
        equal = np.ones(len(left), dtype=bool)
        for offset in range(0, length, 8):
            equal &= self._bytes_at(left + offset, length - offset) == self._bytes_at(
                right + offset, length - offset
            )
        return equal

    def _bytes_at(self, positions: np.ndarray, n_bytes: int = 8) -> np.ndarray:
        keys = self._loads[positions].astype(np.uint64)
        return keys if n_bytes >= 8 else keys >> 8 * (8 - n_bytes)

    def _sort_by_period(self, positions: np.ndarray) -> _Ordering:
        ordering = _Ordering(positions)
        for offset in range(0, PERIOD, 8):
            ordering.refine(self._bytes_at(ordering.tied_positions() + offset))
        return ordering

    def _rank_sample(self) -> np.ndarray:
        """Rank the suffixes on the cover by prefix doubling. The sample extends one period past the end."""
        sample = (PERIOD * np.arange(self._size // PERIOD + 2)[:, None] + COVER).ravel()
        ordering = self._sort_by_period(sample)
        # When real zero bytes tie with the padding, the shorter suffix sorts first.
        ordering.refine(np.minimum(self._size - ordering.tied_positions(), PERIOD))
        ranks = np.empty(len(sample), np.int64)
        indices = np.arange(len(sample))
        prefix_len = PERIOD
        while len(indices):
            ranks[_sample_index(ordering.positions[indices])] = np.maximum.accumulate(
                indices * ordering.opens[indices]
            )
            indices = ordering.tied
            ordering.refine(
                ranks[_sample_index(ordering.tied_positions() + prefix_len)]
            )
            prefix_len *= 2
        return ranks

    def _settle_ties(self, ordering: _Ordering) -> None:
        """Break ties remaining after one period by quicksorting all groups at once, comparing sample ranks."""
        rng = np.random.default_rng(0)
        while len(ordering.tied):
            positions = ordering.tied_positions()
            group_starts = np.flatnonzero(ordering.opens[ordering.tied])
            group_sizes = np.diff(group_starts, append=len(positions))
            pivots = np.repeat(
                positions[group_starts + rng.integers(2**62) % group_sizes], group_sizes
            )
            shift = _SHIFT[positions % PERIOD, pivots % PERIOD]
            ranks, pivot_ranks = (
                self._sample_ranks[_sample_index(starts + shift)]
                for starts in (positions, pivots)
            )
            ordering.partition(np.sign(ranks - pivot_ranks))


class _Ordering:
    """Positions in sorted groups. ``opens`` marks group starts; ``tied`` holds the indices in non-singleton groups."""

    def __init__(self, positions: np.ndarray):
        self.positions = positions.copy()
        self.opens = np.arange(len(positions) + 1) % max(1, len(positions)) == 0
        self.tied = np.arange(len(positions) if len(positions) > 1 else 0)

    def tied_positions(self) -> np.ndarray:
        """Return the positions whose order is still unresolved."""
        return self.positions[self.tied]

    def refine(self, keys: np.ndarray) -> None:
        """Sort and split the groups by one key per tied position, skipping groups whose keys are all equal."""
        is_group_start = self.opens[self.tied]
        is_split = run_start_mask(keys) & ~is_group_start
        if not is_split.any():
            return
        group_ids = np.cumsum(is_group_start)
        needs_sort = np.zeros(group_ids[-1] + 1, dtype=bool)
        needs_sort[group_ids[is_split]] = True
        unsorted_indices = np.flatnonzero(needs_sort[group_ids])
        key_order = unsorted_indices[np.argsort(keys[unsorted_indices])]
        order = key_order[
            np.sort(group_ids[key_order] << 32 | np.arange(len(unsorted_indices)))
            & 0xFFFFFFFF
        ]
        self._rearrange(self.tied[unsorted_indices], order, keys)

    def partition(self, signs: np.ndarray) -> None:
        """Three-way partition each group of tied positions by their ``signs`` (-1, 0 or 1)."""
        keys = 3 * np.cumsum(self.opens[self.tied]) + signs
        self._rearrange(self.tied, np.argsort(keys, kind="stable"), keys)

    def _rearrange(
        self, indices: np.ndarray, order: np.ndarray, keys: np.ndarray
    ) -> None:
        self.positions[indices] = self.positions[self.tied[order]]
        self.opens[indices] |= run_start_mask(keys[order])
        self.tied = self.tied[~(self.opens[self.tied] & self.opens[self.tied + 1])]


def _sample_index(positions: np.ndarray) -> np.ndarray:
    periods = positions // PERIOD
    return periods * len(COVER) + _PLACE_IN_COVER[positions - periods * PERIOD]
