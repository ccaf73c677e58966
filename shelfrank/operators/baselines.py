"""Baseline predictors for benchmarking factor models."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from shelfrank.concurrency import map_concurrently
from shelfrank.operators.errors import error_sums, pooled_errors
from shelfrank.operators.least_squares import Problem, SideSolver, pair_sums
from shelfrank.operators.merging import union_with_label
from shelfrank.schema import BOOKS, Roles, filter_complete_ratings, require_positive
from shelfrank.sources.scratch import RollingTable, materialize


def damped_mean_errors(
    labelled: DataFrame, damping: float = 1, roles: Roles = BOOKS
) -> DataFrame:
    """Compute error metrics for the damped item-mean baseline on each ``split`` except 'train'.

    The prediction is the sum of an item's training ratings divided by (count + ``damping``). Items with
    no training rating aren't scored. The input is scanned once and aggregated by item, split and rating.
    """
    counts = materialize(
        filter_complete_ratings(labelled, roles)
        .groupBy(roles.item, "split", roles.rating)
        .count()
    )
    weight = col("count")
    is_train = col("split") == "train"
    damped_mean = F.sum(weight * col(roles.rating)) / (F.sum(weight) + damping)
    item_means = (
        counts.where(is_train)
        .groupBy(roles.item)
        .agg(damped_mean.alias(roles.prediction))
    )
    scored = counts.where(~is_train).join(item_means, roles.item)
    sums = scored.groupBy("split").agg(
        F.sum(weight).alias("n_rows"), *error_sums(roles, weight)
    )
    return sums.groupBy("split").agg(*pooled_errors())


def fit_biases(
    ratings: DataFrame, iterations: int = 5, damping: float = 1, roles: Roles = BOOKS
) -> DataFrame:
    """Fit rating ~ mean + user bias + item bias by alternating item and user updates, starting from zero.

    Returns ``side``, ``id``, ``n_ratings`` and ``bias``. Duplicate user-item pairs are aggregated once.
    The pairs then stay in ``SideSolver`` blocks, and each step transfers only the other side's biases.
    """
    require_positive(iterations=iterations)
    pairs = pair_sums(ratings, roles)
    global_mean = pairs.agg(F.sum("stars") / F.sum("n")).collect()[0][0] or 0.0
    user_solver, item_solver = map_concurrently(
        ratings.sparkSession,
        lambda keys: SideSolver(pairs, *keys, 2),
        [roles.pair, roles.pair[::-1]],
    )

    def solve_biases(
        moments: np.ndarray, _: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute damped biases. Vectors are [1, bias], so moment row 0 is (count, other side's bias sum, rating sum)."""
        n, bias_sums, rating_sums = moments[:, 0].T
        return np.column_stack(
            [
                np.ones(len(n)),
                (rating_sums - n * global_mean - bias_sums) / (n + damping),
            ]
        ), np.zeros(len(n))

    problems = [Problem(2, 0, rule=solve_biases)]
    users = user_solver.ids.withColumn("features", lit([1.0, 0.0]))
    with user_solver.iterating(), item_solver.iterating(), RollingTable(
        ratings.sparkSession
    ) as rolling_table:
        for _ in range(iterations - 1):
            items = item_solver.pass_on(users, problems, user_solver, rolling_table)
            users = user_solver.pass_on(items, problems, item_solver, rolling_table)
        items = item_solver.solve_all(users, problems)
        users = user_solver.solve_all(items, problems)
    output_cols = col("n_ratings")[0].alias("n_ratings"), col("features")[1].alias(
        "bias"
    )
    bias_tables = (
        table.select(col(key).alias("id"), *output_cols)
        for key, table in zip(roles.pair, (users, items))
    )
    return union_with_label(dict(zip(roles.sides, bias_tables)), "side")
