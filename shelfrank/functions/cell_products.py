"""Top-k inner product search over one large item block, using per-cell bounds to prune most cells."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from shelfrank.functions.arrays import downcast_to_int
from shelfrank.functions.boxes import BoundingBoxes, normalize_with_norms
from shelfrank.functions.top_products import BOUND_TOLERANCE, ItemBlock, Pairs

_BOUNDS_PER_BATCH = 2**15
_SCORES_PER_BATCH = 2**17
_VALUES_PER_STEP = 2**22
_PROBE_GROWTH_FACTOR = 6


class CellBlock(ItemBlock):
    """Items partitioned into cells. A non-zero query scores only cells whose upper bound reaches its k-th score.

    Each cell's minimum cosine distance is multiplied by ``distance_scale``, so the search is exact at 1.
    """

    def __init__(self, items: pa.Table, distance_scale: float = 1):
        items = items.sort_by("item")
        cells = np.unique(items["cell"], return_inverse=True)[1]
        super().__init__(items, cells)
        self._stretch, self._cells = distance_scale, downcast_to_int(
            cells[self._id_rank]
        )
        self._offsets = np.append(0, np.cumsum(np.bincount(cells)))
        polar = normalize_with_norms(self._columns.T)
        extrema = (
            ufunc.reduceat(part, self._offsets[:-1])
            for part in polar
            for ufunc in (np.minimum, np.maximum)
        )
        self._boxes = BoundingBoxes(*map(np.asfortranarray, extrema))
        scales = np.where(self._boxes.longest > 0, self._boxes.longest, 1)[
            self._cells, None
        ]
        self._rough = np.divide(
            self._columns.T, scales, out=np.empty(self._columns.T.shape, np.float32)
        )

    def _queries_per_step(self, k: int) -> int:
        return max(1, _VALUES_PER_STEP // (len(self._offsets) + 16 * k))

    def _candidates(
        self, queries: np.ndarray, excluded: Pairs, cutoff: np.ndarray, k: int
    ) -> Pairs:
        tol = BOUND_TOLERANCE * np.linalg.norm(queries, axis=1) * self._norms.max()
        cutoff = np.maximum(cutoff - tol, np.finfo(float).min)
        order = np.argsort(self._cells[excluded[1]], kind="stable")
        excluded_row = excluded[0][order]
        excluded_item = excluded[1][order]
        excluded_key = (
            self._cells[excluded_item].astype(np.int64) * len(queries) + excluded_row
        )

        candidates = [(np.zeros(0, np.int64),) * 2]
        n_candidates = 0
        for is_first_round, cell, rows in self._visits(queries, cutoff):
            item_slice = slice(*self._offsets[cell : cell + 2])
            span = slice(
                *np.searchsorted(
                    excluded_key, cell * len(queries) + rows[[0, -1]] + [0, 1]
                )
            )
            scores = self._scores(
                queries, rows, item_slice, (excluded_row[span], excluded_item[span])
            )
            hits = (
                None if is_first_round else np.flatnonzero(scores >= cutoff[rows, None])
            )
            if hits is None or len(hits) > 2 * k * len(rows):
                if scores.shape[1] >= k:
                    cutoff[rows] = np.maximum(
                        cutoff[rows],
                        np.partition(scores, -k, axis=1)[:, -k] - tol[rows],
                    )
                hits = np.flatnonzero(scores >= cutoff[rows, None])
            hit_row, hit_col = np.divmod(hits, scores.shape[1])
            candidates.append((rows[hit_row], item_slice.start + hit_col))
            n_candidates += len(hit_row)
            if n_candidates > 2 * k * len(queries):
                candidates = [
                    self._raise_floors(
                        queries,
                        tuple(map(np.concatenate, zip(*candidates))),
                        cutoff,
                        tol,
                        k,
                    )
                ]
                n_candidates = len(candidates[0][0])
        return tuple(map(np.concatenate, zip(*candidates)))

    def _visits(
        self, queries: np.ndarray, cutoff: np.ndarray
    ) -> Iterator[tuple[bool, int, np.ndarray]]:
        """Yield (is_first_round, cell, query rows) where the bound reaches the current ``cutoff``, best cells first."""
        n_cells = len(self._offsets) - 1
        batches = np.array_split(
            queries, 1 + len(queries) * n_cells // _BOUNDS_PER_BATCH
        )
        bounds = np.vstack(
            [self._boxes.bounds(batch, self._stretch) for batch in batches]
        )
        n_probes = _PROBE_GROWTH_FACTOR ** np.arange(3)
        min_bounds = [
            *np.sort(bounds, axis=1)[:, -n_probes[n_probes < n_cells]].T,
            np.full(len(queries), -np.inf),
        ]
        bounds = np.ascontiguousarray(bounds.T)
        directions, norms = normalize_with_norms(queries)
        directions = directions.astype(np.float32)
        for probe_round, min_bound in enumerate(min_bounds):
            for cell in np.argsort(-self._boxes.longest):
                rows = np.flatnonzero(
                    (bounds[cell] >= min_bound) & (bounds[cell] >= cutoff)
                )
                bounds[cell, rows] = -np.inf
                step = max(
                    1,
                    _SCORES_PER_BATCH
                    // (self._offsets[cell + 1] - self._offsets[cell]),
                )
                # Pre-filter in float32, since most cells probed by an exact search yield no candidates.
                if probe_round and len(rows) and self._stretch == 1:
                    rows = rows[
                        norms[rows] * self._ceilings(directions[rows], cell, step)
                        >= cutoff[rows]
                    ]
                for start in range(0, len(rows), step):
                    yield probe_round == 0, cell, rows[start : start + step]

    def _ceilings(self, directions: np.ndarray, cell: int, step: int) -> np.ndarray:
        """Return an upper bound on each direction's score in a cell: the float32 maximum plus a rounding margin."""
        items = self._rough[slice(*self._offsets[cell : cell + 2])]
        maxima = [
            (items @ directions[start : start + step].T).max(axis=0)
            for start in range(0, len(directions), step)
        ]
        tol = (items.shape[1] + 4) * float(np.finfo(np.float32).eps)
        return (np.concatenate(maxima, dtype=float) + tol) * self._boxes.longest[cell]
