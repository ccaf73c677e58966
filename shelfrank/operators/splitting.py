"""User-based train, validation and test splits.

The split label is computed from each row's own ids. This needs no shuffle, preserves every row,
keeps duplicate user-item pairs in the same split, and gives identical results in batch and streaming.
Only some rows of validation and test users are held out, because a model can't score unseen users.
Rows with a null user belong to no split and are dropped.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, floor, lit, when

from shelfrank.functions.draws import SEED, draw_uniform
from shelfrank.operators.activity import materialize_user_set
from shelfrank.operators.numbering import number_rows_within_group
from shelfrank.operators.skew import lookup
from shelfrank.schema import BOOKS, Roles, filter_not_null

TEST_FOLD = -1
HELD_FOR = "held_for"


def user_group(
    weights: Mapping[str, float], seed: int = SEED, roles: Roles = BOOKS
) -> Column:
    """Return the group name for the row's user, assigning users in proportion to ``weights``."""
    user_draw = draw_uniform("split", roles.user, seed=seed)
    bounds = _cumulative_shares(*weights.values())
    return coalesce(
        *(when(user_draw.below(bound), name) for name, bound in zip(weights, bounds))
    )


def assign_groups(
    df: DataFrame, weights: Mapping[str, float], seed: int = SEED, roles: Roles = BOOKS
) -> DataFrame:
    """Return one row per distinct user, with their ``user_group``."""
    users = filter_not_null(df, roles.user).select(roles.user).distinct()
    return users.withColumn("user_group", user_group(weights, seed, roles))


def is_held_out(
    fraction: float = 0.5, seed: int = SEED, roles: Roles = BOOKS
) -> Column:
    """Return a deterministic predicate that selects each user-item pair with probability ``fraction``."""
    return draw_uniform("holdout", *roles.pair, seed=seed).below(fraction)


def hold_out(
    df: DataFrame,
    users: DataFrame,
    fraction: float = 0.5,
    seed: int = SEED,
    roles: Roles = BOOKS,
) -> DataFrame:
    """Add ``held_out``: true for about ``fraction`` of the rows of each user in ``users``, otherwise false."""
    holdout_users = materialize_user_set(users, roles).withColumn("_listed", lit(True))
    flagged_df = lookup(
        filter_not_null(df, roles.user), holdout_users, roles.user, "left"
    )
    held_out = col("_listed").isNotNull() & is_held_out(fraction, seed, roles)
    return flagged_df.withColumn("held_out", held_out).drop("_listed")


def split_alternating_rows(
    df: DataFrame, shuffle: bool = False, seed: int = SEED, roles: Roles = BOOKS
) -> DataFrame:
    """Split each user's rows in half by row number parity, adding ``row_no`` and ``half`` ('odd' or 'even').

    Rows are ordered by item and then by the remaining columns, or pseudorandomly if ``shuffle`` is set.
    """
    order_by = [roles.item, *(name for name in df.columns if name not in roles.pair)]
    if shuffle:
        order_by.insert(0, draw_uniform("shuffle", *roles.pair, seed=seed).digest)
    numbered_df = number_rows_within_group(df, "row_no", roles.user, order_by)
    return numbered_df.withColumn(
        "half", when(col("row_no") % 2 == 0, "even").otherwise("odd")
    )


@dataclass(frozen=True)
class HoldOut:
    """Hold-out split whose validation and test sets come from disjoint groups of users."""

    weights: Sequence[float] = (0.6, 0.2, 0.2)
    held_fraction: float = 0.5
    seed: int = SEED

    def __post_init__(self) -> None:
        if len(_cumulative_shares(*self.weights)) != 3:
            raise ValueError(
                f"give one weight each for train, val and test, not {list(self.weights)}"
            )

    @property
    def folds(self) -> int:
        """Always 1: tuning treats a hold-out split as single-fold cross-validation."""
        return 1

    def label(self, df: DataFrame, roles: Roles = BOOKS) -> DataFrame:
        """Add a ``split`` column: 'train', 'val' or 'test'."""
        return filter_not_null(df, roles.user).withColumn(
            "split", self._choose("train", "val", "test", roles)
        )

    def held_for(self, roles: Roles = BOOKS) -> Column:
        """Return fold 0 for validation rows, ``TEST_FOLD`` for test rows and null otherwise."""
        return self._choose(None, 0, TEST_FOLD, roles).alias(HELD_FOR)

    def _choose(
        self, train_label: object, val_label: object, test_label: object, roles: Roles
    ) -> Column:
        train_end, val_end, _ = _cumulative_shares(*self.weights)
        user_draw = draw_uniform("split", roles.user, seed=self.seed)
        is_train = user_draw.below(train_end) | ~is_held_out(
            self.held_fraction, self.seed, roles
        )
        return (
            when(is_train, train_label)
            .when(user_draw.below(val_end), val_label)
            .otherwise(test_label)
        )


@dataclass(frozen=True)
class KFold:
    """K-fold split with a fixed group of test users and the remaining users assigned uniformly to folds."""

    folds: int = 4
    test_share: float = 0.2
    held_fraction: float = 0.5
    seed: int = SEED

    def __post_init__(self) -> None:
        if not isinstance(self.folds, int) or self.folds < 2:
            raise ValueError(
                f"cross-validation needs at least two folds, not {self.folds!r}"
            )

    def label(self, df: DataFrame, roles: Roles = BOOKS) -> DataFrame:
        """Add the user's ``fold_no`` (``TEST_FOLD`` for test users) and the row's ``held_out`` flag."""
        held_out = is_held_out(self.held_fraction, self.seed, roles)
        return filter_not_null(df, roles.user).withColumns(
            {"fold_no": self._fold(roles), "held_out": held_out}
        )

    def held_for(self, roles: Roles = BOOKS) -> Column:
        """Return the fold number for validation rows, ``TEST_FOLD`` for test rows and null otherwise."""
        return when(
            is_held_out(self.held_fraction, self.seed, roles), self._fold(roles)
        ).alias(HELD_FOR)

    def _fold(self, roles: Roles) -> Column:
        is_cv_user = draw_uniform("split", roles.user, seed=self.seed).below(
            1 - self.test_share
        )
        fold = floor(
            draw_uniform("fold", roles.user, seed=self.seed).value * self.folds
        ).cast("int")
        return when(is_cv_user, fold).otherwise(TEST_FOLD)


SplitScheme = HoldOut | KFold


def is_evaluation_row(fold: int) -> Column:
    """Return a ``held_for`` predicate matching a fold's validation rows, or the test rows for ``TEST_FOLD``."""
    return col(HELD_FOR).eqNullSafe(fold)


def is_training_row(fold: int) -> Column:
    """Return a ``held_for`` predicate matching a fold's training rows, or the refit rows for ``TEST_FOLD``.

    Test rows are always excluded. The refit rows are the union of any fold's training and validation rows.
    """
    return ~is_evaluation_row(fold) & ~is_evaluation_row(TEST_FOLD)


def _cumulative_shares(*weights: float) -> list[float]:
    if not weights or not all(0 < weight < math.inf for weight in weights):
        raise ValueError(f"weights must be positive numbers, not {list(weights)}")
    # Use exact fractions so that (3, 1, 1) and (0.6, 0.2, 0.2) give the same split and the last bound is exactly 1.
    cumulative_weights = list(accumulate(Fraction(str(weight)) for weight in weights))
    return [
        float(partial_sum / cumulative_weights[-1])
        for partial_sum in cumulative_weights
    ]
