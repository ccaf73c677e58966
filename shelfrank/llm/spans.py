"""Half-open intervals within the rows of a chunk."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shelfrank.functions.arrays import to_lists
from shelfrank.llm.ragged import merge_intervals

SPANS_TYPE = "array<struct<start: long, end: long>>"

# Spark strings are shorter than 2^32 bytes, so a row index and a position can be packed into one integer.
_ROW_STRIDE = 2**32


class Spans(NamedTuple):
    """Intervals from ``start`` to ``end``, relative to the beginning of their ``row``."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def merged(self) -> Spans:
        """Merge overlapping or adjacent spans and return them sorted by row and start."""
        row_offset = self.row.astype(np.int64) * _ROW_STRIDE
        starts, ends = merge_intervals(row_offset + self.start, row_offset + self.end)
        return Spans(*np.divmod(starts, _ROW_STRIDE), ends % _ROW_STRIDE)

    def total_lengths(self, n_rows: int) -> np.ndarray:
        """Sum the span lengths in each row."""
        return np.bincount(self.row, self.end - self.start, n_rows).astype(np.int64)

    def to_lists(self, n_rows: int) -> pa.Array:
        """Convert to an Arrow array with one list per row. The spans must be sorted by row."""
        pairs = pa.StructArray.from_arrays([self.start, self.end], ["start", "end"])
        return to_lists(pairs, np.bincount(self.row, minlength=n_rows))
