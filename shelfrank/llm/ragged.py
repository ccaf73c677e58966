"""Ragged arrays that store many texts or sequences in one flat buffer for vectorized processing."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Words are separated by the space and the five control characters from tab to carriage return.
NOT_WHITESPACE = ~np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))


class Ragged(NamedTuple):
    """A ragged array in which row ``i`` is ``values[offsets[i] : offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    def where(self, mask: np.ndarray) -> Ragged:
        """Filter each row to the values where ``mask`` is true."""
        dropped_before = np.searchsorted(np.flatnonzero(~mask), self.offsets)
        return Ragged(self.values[mask], self.offsets - dropped_before)

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array with one value per row."""
        offsets = (self.offsets * self.values.itemsize).astype(np.int64)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class Words(NamedTuple):
    """Start and end byte positions of the words in a batch of texts. ``offsets`` delimits each text's words."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def utf8_bytes(texts: pa.Array) -> Ragged:
    """Return a zero-copy view of the bytes of non-null string or binary values."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return Ragged(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_points(texts: pa.Array) -> Ragged:
    """Decode non-null strings into Unicode code points."""
    decoded = utf8_bytes(texts).values.tobytes().decode()
    return Ragged(
        np.frombuffer(decoded.encode("utf-32-le"), np.uint32),
        lengths_to_offsets(np.asarray(pc.utf8_length(texts))),
    )


def find_words(texts: Ragged, is_word_byte: np.ndarray = NOT_WHITESPACE) -> Words:
    """Find the maximal runs of word bytes within each text."""
    in_word = np.concatenate([[False], is_word_byte.take(texts.values), [False]])
    is_boundary = in_word[1:] != in_word[:-1]
    is_boundary[texts.offsets] = True
    starts = np.flatnonzero(is_boundary & in_word[1:])
    return Words(
        starts,
        np.flatnonzero(is_boundary & in_word[:-1]),
        np.searchsorted(starts, texts.offsets),
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive rows to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def row_numbers(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each value, given the lengths of consecutive rows."""
    return np.repeat(np.arange(len(lengths)), lengths)


def rows_at(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the row containing each position."""
    return np.searchsorted(offsets, positions, side="right") - 1


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the start of each run of equal values."""
    is_run_start = np.ones(len(values), dtype=bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_new_interval = np.ones(len(starts), dtype=bool)
    is_new_interval[1:] = starts[1:] > ends[:-1]
    return starts[is_new_interval], ends[np.roll(is_new_interval, -1)]


def coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` that is true inside the intervals, which must be sorted and disjoint."""
    bounds = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(bounds) - 1) % 2 == 1, np.diff(bounds))
