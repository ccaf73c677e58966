"""Update a factor model incrementally, without retraining from scratch.

Folding in new users, warm-starting from a saved model and refitting the ids affected by a batch all
use exact least-squares solves for one side (users or items) with the other held fixed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    expr,
    lit,
    sqrt,
    when,
    zeroifnull,
)

from shelfrank.concurrency import map_concurrently
from shelfrank.operators.least_squares import SideSolver, rating_terms
from shelfrank.operators.merging import union_with_label
from shelfrank.operators.model import FactorModel, upsert_factors
from shelfrank.operators.profiling import one_row_each
from shelfrank.operators.skew import lookup, lookup_each
from shelfrank.schema import BOOKS, Roles, require_positive
from shelfrank.sources.scratch import materialize

_TOUCHED_SIDES = "_touched_sides"


def solve_users(model: FactorModel, ratings: DataFrame, reg_param: float) -> DataFrame:
    """Solve for the factors of every user in ``ratings``, holding the model's item factors fixed."""
    solver = SideSolver(
        rating_terms(ratings, model.roles),
        model.roles.user,
        model.roles.item,
        model.rank,
    )
    return solver.solve(model.items, reg_param)


def fold_in_users(
    model: FactorModel, ratings: DataFrame, reg_param: float = 0.1
) -> DataFrame:
    """Compute the factors and resulting ``loss`` for users in ``ratings`` that are not in the model."""
    user_col = model.roles.user
    new_user_factors = solve_users(
        model,
        lookup(ratings, model.users.select(user_col), user_col, "anti"),
        reg_param,
    )
    return new_user_factors.select(
        user_col, "n_ratings", "features", expr("squared_error + penalty AS loss")
    )


class AffectedIds:
    """The distinct user and item ids in a batch of changes, materialized as DataFrames in ``ids``."""

    def __init__(self, changes: DataFrame, roles: Roles = BOOKS):
        self.ids = {
            key: materialize(changes.select(key).distinct()) for key in roles.pair
        }
        self.bits = {roles.user: 1, roles.item: 2}

    def narrow(self, rows: DataFrame) -> DataFrame:
        """Filter to rows with an affected user or item."""
        return self.marked(rows).drop(_TOUCHED_SIDES)

    def marked(self, rows: DataFrame) -> DataFrame:
        """Filter like ``narrow``, adding a bitmask column so ``refit_affected_factors`` can skip the joins."""
        if _TOUCHED_SIDES in rows.columns:
            return rows
        flag_tables = {
            key: ids_df.withColumn(f"_{key}_touched", lit(self.bits[key]))
            for key, ids_df in self.ids.items()
        }
        bitmask = sum(zeroifnull(f"_{key}_touched") for key in flag_tables).alias(
            _TOUCHED_SIDES
        )
        return (
            lookup_each(rows, flag_tables, "left")
            .select(*rows.columns, bitmask)
            .where(col(_TOUCHED_SIDES) > 0)
        )


def refit_affected_factors(
    model: FactorModel, ratings: DataFrame, affected_ids: AffectedIds, reg_param: float
) -> FactorModel:
    """Refit the affected items on all their ``ratings``, then the affected users.

    Unrelated ratings are ignored and are best filtered out beforehand. The returned model contains
    only the refitted factors.
    """
    roles = model.roles
    terms = rating_terms(affected_ids.marked(ratings), model.roles, _TOUCHED_SIDES)

    def build_solver(keys: tuple[str, str]) -> SideSolver:
        side_terms = terms.where(col("part").bitwiseAND(affected_ids.bits[keys[0]]) > 0)
        return SideSolver(side_terms.withColumn("part", lit(0)), *keys, model.rank)

    user_solver, item_solver = map_concurrently(
        ratings.sparkSession, build_solver, [roles.pair, roles.pair[::-1]]
    )
    items = item_solver.solve(model.users, reg_param).select(roles.item, "features")
    users = user_solver.solve(
        materialize(upsert_factors(model.items, items, roles.item)), reg_param
    )
    return FactorModel(users.select(roles.user, "features"), items, model.rank, roles)


def continue_training(
    ratings: DataFrame,
    user_factors: DataFrame,
    rank: int,
    reg_param: float = 0.1,
    iterations: int = 5,
    initial_factor_value: float = 0.1,
    roles: Roles = BOOKS,
) -> tuple[FactorModel, DataFrame]:
    """Warm-start ALS from saved user factors, solving for items and then users in each iteration.

    Users without saved factors have every feature initialised to ``initial_factor_value``. Returns the
    new model and a DataFrame of the ``objective`` and ``train_rmse`` after each ``iteration``.
    """
    require_positive(rank=rank, iterations=iterations)
    terms = rating_terms(ratings, roles)
    user_solver, item_solver = map_concurrently(
        ratings.sparkSession,
        lambda keys: SideSolver(terms, *keys, rank),
        [roles.pair, roles.pair[::-1]],
    )
    initial_features = coalesce(
        col("features").cast("array<double>"),
        array_repeat(lit(initial_factor_value), rank),
    )
    users = user_solver.ids.join(user_factors, roles.user, "left")
    users = materialize(users.withColumn("features", initial_features))

    losses = {}
    with user_solver.iterating(), item_solver.iterating():
        for iteration in range(1, iterations + 1):
            items = item_solver.solve(users, reg_param)
            users = user_solver.solve(items, reg_param)
            user_losses = users.select("n_ratings", "squared_error", "penalty")
            losses[iteration] = user_losses.unionByName(
                items.select("penalty"), allowMissingColumns=True
            )

    def build_metric_columns(iteration: int) -> list[Column]:
        squared_error, penalty, n_ratings = (
            F.sum(when(col("iteration") == iteration, col(name)))
            for name in ("squared_error", "penalty", "n_ratings")
        )
        return [
            (squared_error + penalty).alias("objective"),
            sqrt(squared_error / n_ratings).alias("train_rmse"),
        ]

    metrics = one_row_each(
        union_with_label(losses, "iteration"),
        "iteration",
        {n: build_metric_columns(n) for n in losses},
    )
    model = FactorModel(
        users.select(roles.user, "features"),
        items.select(roles.item, "features"),
        rank,
        roles,
    )
    return model, metrics
