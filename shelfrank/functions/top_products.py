"""Top-k inner product search for a batch of queries against one bounded item block, within a task.

Candidates are stored as two parallel arrays: query row indices and item positions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfrank.functions.arrays import to_lists, to_matrix

# Bounds are relaxed by this tolerance so that floating-point error never prunes a true result.
BOUND_TOLERANCE = 1e-12

_QUERIES_PER_STEP = 256
_ITEMS_PER_STEP = 512

Pairs = tuple[np.ndarray, np.ndarray]


class ItemBlock:
    """Items sorted by descending norm. A query stops early once |query| * |item| falls below its k-th score."""

    def __init__(self, items: pa.Table, group_ids: np.ndarray | None = None):
        """Build the block. ``group_ids``, given in item id order, marks items to store contiguously."""
        items = items.sort_by("item")
        vectors = to_matrix(items["features"])
        norms = np.linalg.norm(vectors, axis=1)
        self._id_rank = np.lexsort(
            [-norms] if group_ids is None else [-norms, group_ids]
        )
        self._in_id_order = np.argsort(self._id_rank)
        self._ids = items["item"].combine_chunks().take(self._id_rank)
        self._norms = norms[self._id_rank]
        self._columns = np.ascontiguousarray(vectors[self._id_rank].T)

        position = np.arange(len(items))
        is_run_start = np.diff(self._columns, prepend=np.inf).any(axis=0)
        self._copies_before = position - np.maximum.accumulate(position * is_run_start)

    def answer(self, requests: pa.Table, k: int) -> Iterator[pa.RecordBatch]:
        """Yield each request's ``query`` with its top ``k`` ``items`` and ``scores``, breaking ties by lowest id.

        Each request has ``features``, a list of ``excluded`` items and a ``floor``, the minimum score
        to return.
        """
        exclusions = requests["excluded"].combine_chunks()
        index = np.asarray(pc.index_in(exclusions.flatten(), self._ids).fill_null(-1))
        excluded_row = np.asarray(pc.list_parent_indices(exclusions))[index >= 0]
        excluded_item = index[index >= 0]
        offset = 0
        for batch in requests.to_batches(self._queries_per_step(k)):
            span = slice(*np.searchsorted(excluded_row, [offset, offset + len(batch)]))
            queries = to_matrix(batch["features"])
            excluded = (excluded_row[span] - offset, excluded_item[span])
            candidates = self._candidates(
                queries, excluded, np.asarray(batch["floor"]), k
            )
            (row, item), score = self._first_k(queries, candidates, k)
            lengths = np.bincount(row, minlength=len(batch))
            lists = [to_lists(self._ids.take(item), lengths), to_lists(score, lengths)]
            yield pa.record_batch(
                [batch["query"], *lists], ["query", "items", "scores"]
            )
            offset += len(batch)

    def _queries_per_step(self, k: int) -> int:
        return _QUERIES_PER_STEP

    def _candidates(
        self, queries: np.ndarray, excluded: Pairs, cutoff: np.ndarray, k: int
    ) -> Pairs:
        """Scan items in batches for candidates, raising each query's ``cutoff`` to its k-th best score so far."""
        query_norms = np.linalg.norm(queries, axis=1)
        tol = BOUND_TOLERANCE * query_norms * self._norms[0]
        cutoff = np.maximum(cutoff - tol, np.finfo(float).min)
        # Among tied items, a query needs at most this many of the lowest ids.
        max_ties = k + np.bincount(excluded[0], minlength=len(queries))
        row, item = self._lowest_free_ids(
            np.where((query_norms == 0) & (cutoff <= 0), max_ties, 0), excluded
        )
        cutoff[query_norms == 0] = np.inf

        step = max(_ITEMS_PER_STEP, 4 * k)
        for start in range(0, len(self._ids), step):
            is_active = query_norms * self._norms[start] + tol >= cutoff
            if not is_active.any():
                break
            rows = np.flatnonzero(
                is_active & (max_ties > self._copies_before[start : start + step].min())
            )
            scores = self._scores(queries, rows, slice(start, start + step), excluded)
            if start == 0 and scores.shape[1] >= k:
                cutoff[rows] = np.maximum(
                    cutoff[rows], np.partition(scores, -k, axis=1)[:, -k] - tol[rows]
                )
            hit_row, hit_col = np.divmod(
                np.flatnonzero(scores >= cutoff[rows, None]), scores.shape[1]
            )
            row = np.append(row, rows[hit_row])
            item = np.append(item, start + hit_col)
            if len(row) > 3 * k * len(queries):
                row, item = self._raise_floors(queries, (row, item), cutoff, tol, k)
        return row, item

    def _raise_floors(
        self,
        queries: np.ndarray,
        candidates: Pairs,
        cutoff: np.ndarray,
        tol: np.ndarray,
        k: int,
    ) -> Pairs:
        """Keep each query's top ``k`` candidates and raise its ``cutoff`` in place to the k-th score, if any."""
        (row, item), score = self._first_k(queries, candidates, k)
        is_kth = _cumcount(row) == k - 1
        cutoff[row[is_kth]] = np.maximum(
            cutoff[row[is_kth]], score[is_kth] - tol[row[is_kth]]
        )
        return row, item

    def _scores(
        self, queries: np.ndarray, rows: np.ndarray, item_slice: slice, excluded: Pairs
    ) -> np.ndarray:
        """Score the selected queries against a slice of items, masking excluded pairs with negative infinity."""
        scores = queries[rows] @ self._columns[:, item_slice]
        score_row = np.full(len(queries), -1)
        score_row[rows] = np.arange(len(rows))
        row, item = excluded
        matches = np.flatnonzero((item >= item_slice.start) & (item < item_slice.stop))
        matches = matches[score_row[row[matches]] >= 0]
        scores[score_row[row[matches]], item[matches] - item_slice.start] = -np.inf
        return scores

    def _lowest_free_ids(self, limit: np.ndarray, excluded: Pairs) -> Pairs:
        """Return each query's ``limit`` lowest ids minus exclusions. Sufficient for zero vectors, which always tie."""
        n_items = len(self._ids)
        row = np.repeat(np.arange(len(limit)), np.minimum(limit, n_items))
        item = self._in_id_order[_cumcount(row)]
        is_relevant = limit[excluded[0]] > 0
        is_allowed = ~np.isin(
            row * n_items + item,
            excluded[0][is_relevant] * n_items + excluded[1][is_relevant],
        )
        return row[is_allowed], item[is_allowed]

    def _first_k(
        self, queries: np.ndarray, candidates: Pairs, k: int
    ) -> tuple[Pairs, np.ndarray]:
        """Return each query's top ``k`` candidates in rank order, with their scores.

        Matrix multiplication may round differently for identical vectors, so the scores are recomputed
        in a fixed summation order before breaking ties.
        """
        row, item = candidates
        score = np.zeros(len(row))
        for query_values, item_values in zip(queries.T, self._columns, strict=True):
            score += query_values[row] * item_values[item]
        # Sorting by one composite integer key is several times faster than sorting by three keys.
        unique_scores, score_rank = np.unique(-score, return_inverse=True)
        order = np.argsort(
            (row * len(unique_scores) + score_rank) * len(self._ids)
            + self._id_rank[item]
        )
        top_k = order[_cumcount(row[order]) < k]
        return (row[top_k], item[top_k]), score[top_k]


def _cumcount(sorted_rows: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of equal values."""
    counts = np.bincount(sorted_rows)
    return np.arange(len(sorted_rows)) - np.repeat(np.cumsum(counts) - counts, counts)
