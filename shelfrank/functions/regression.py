"""Batched non-negative ridge regression for many ids within a single task.

The fit depends on an id's ratings only through their *moments*: the sum of ``z z^T`` over its rows,
where ``z`` is the counterpart's (user's or item's) features followed by the rating. Moments are
additive, so the rows for one id can be split across tasks.
"""

from __future__ import annotations

from itertools import count

import numpy as np

_MAX_FULL_EXCHANGES = 3


def sum_moments(
    features: np.ndarray, counts: np.ndarray, sums: np.ndarray, sum_squares: np.ndarray
) -> np.ndarray:
    """Compute each id's moment matrix from inputs with one row per id and one column per counterpart.

    Each counterpart has ``features`` and the count, sum and sum of squares of its ratings. Rows are
    padded with counterparts that have no ratings.
    """
    n_ids, _, rank = features.shape
    moments = np.empty((n_ids, rank + 1, rank + 1))
    moments[:, :rank, :rank] = (features * counts[:, :, None]).mT @ features
    moments[:, rank, :rank] = moments[:, :rank, rank] = (sums[:, None] @ features)[:, 0]
    moments[:, rank, rank] = sum_squares.sum(axis=1)
    return moments


def fit_nonnegative(
    moments: np.ndarray, ridge: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each id's features x >= 0 that minimize squared error + ridge * |x|^2, and the squared error."""
    rank = moments.shape[1] - 1
    gram = moments[:, :rank, :rank] + ridge[:, None, None] * np.eye(rank)
    features = _solve_nonnegative(gram, moments[:, rank, :rank])
    augmented = np.hstack([features, -np.ones((len(features), 1))])
    return features, np.einsum("ti,tij,tj->t", augmented, moments, augmented).clip(
        min=0
    )


def _solve_nonnegative(gram: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Minimize ``x^T gram x - 2 x^T rhs`` subject to x >= 0 by block principal pivoting (Kim and Park, 2011)."""
    n_ids, rank = rhs.shape
    solution = np.zeros((n_ids, rank))
    free = np.ones((n_ids, rank), dtype=bool)
    min_infeasible = np.full(n_ids, rank + 1)
    retries_left = np.full(n_ids, _MAX_FULL_EXCHANGES)
    pending = np.arange(n_ids)
    for iteration in count():
        a = gram[pending]
        b = rhs[pending]
        is_free = free[pending]
        restricted = np.where(
            is_free[:, :, None] & is_free[:, None, :], a, np.eye(rank)
        )
        x = np.linalg.solve(restricted, np.where(is_free, b, 0)[:, :, None])[:, :, 0]
        solution[pending] = np.abs(x)

        # Gradually relax the tolerance so that floating-point noise can't make a variable cycle forever.
        tol = 10.0 ** (iteration // (10 * rank) - 12) * np.abs(b).max(
            axis=1, keepdims=True
        )
        infeasible = np.where(is_free, x < 0, np.einsum("tij,tj->ti", a, x) - b < -tol)
        unsolved = infeasible.any(axis=1)
        pending = pending[unsolved]
        infeasible = infeasible[unsolved]
        if not pending.size:
            break

        # Exchanging all infeasible variables is fast but may cycle; exchanging only the first always terminates.
        n_infeasible = infeasible.sum(axis=1)
        retries_left[pending] = np.where(
            n_infeasible < min_infeasible[pending],
            _MAX_FULL_EXCHANGES,
            retries_left[pending] - 1,
        )
        min_infeasible[pending] = np.minimum(min_infeasible[pending], n_infeasible)
        free[pending] ^= infeasible & (
            (retries_left[pending, None] >= 0) | (infeasible.cumsum(axis=1) == 1)
        )
    return solution
