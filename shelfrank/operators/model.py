"""A factor model: a table of user vectors and a table of item vectors, keyed by the original ids."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, size

from shelfrank.functions.numbers import dot_product
from shelfrank.operators.skew import lookup_each
from shelfrank.schema import BOOKS, Roles, require_columns


def vector_length(*tables: DataFrame) -> int:
    """Return the length of ``features`` in the first non-empty table, or 1 if all are empty."""
    first_rows = (table.select(size("features")).first() for table in tables)
    return next((row[0] for row in first_rows if row), 1)


@dataclass(frozen=True)
class FactorModel:
    """Predicts a rating as the dot product of a user's and an item's ``features``."""

    users: DataFrame
    items: DataFrame
    rank: int
    roles: Roles = BOOKS

    @classmethod
    def from_tables(
        cls, users: DataFrame, items: DataFrame, roles: Roles = BOOKS
    ) -> FactorModel:
        """Create a model from user and item factor tables, each with one row per id."""
        users = require_columns(users, [roles.user, "features"]).select(
            roles.user, "features"
        )
        items = require_columns(items, [roles.item, "features"]).select(
            roles.item, "features"
        )
        return cls(users, items, vector_length(users, items), roles)

    def score(
        self, df: DataFrame, keep_cold: bool = False, data_type: str = "float"
    ) -> DataFrame:
        """Add the prediction column, without clipping it to the rating scale.

        Cold-start rows (unknown user or item) are dropped, or get a null prediction if ``keep_cold`` is set.
        """
        prediction = dot_product("_user", "_item", self.rank).cast(data_type)
        return (
            self.with_features(df, keep_cold)
            .withColumn(self.roles.prediction, prediction)
            .drop("_user", "_item")
        )

    def with_features(self, df: DataFrame, keep_cold: bool = False) -> DataFrame:
        """Join the user and item vectors to each row as ``_user`` and ``_item``."""
        factors_by_key = {
            self.roles.user: self.users.withColumnRenamed("features", "_user"),
            self.roles.item: self.items.withColumnRenamed("features", "_item"),
        }
        return lookup_each(df, factors_by_key, "left" if keep_cold else "inner")

    def transposed(self) -> FactorModel:
        """Return the model with users and items swapped, so that per-user operations can be applied to items."""
        roles = replace(self.roles, user=self.roles.item, item=self.roles.user)
        return FactorModel(self.items, self.users, self.rank, roles)

    def by_side(self) -> DataFrame:
        """Union the user and item factors into one table with columns ``side``, ``id`` and ``features``."""
        user_factors, item_factors = (
            table.select(lit(side).alias("side"), col(key).alias("id"), "features")
            for (side, key), table in zip(
                self.roles.sides.items(), (self.users, self.items)
            )
        )
        return user_factors.unionByName(item_factors)


def upsert_factors(factors: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Upsert ``updates`` into a user or item factor table, matching on ``key``."""
    updates = updates.select(key, col("features").cast("array<float>"))
    return factors.join(updates, key, "anti").unionByName(updates)
