"""User activity metrics, attrition by activity threshold, and activity filters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    inline,
    lit,
    struct,
)

from shelfrank.functions.numbers import percentage, total
from shelfrank.operators.skew import lookup, lookup_each
from shelfrank.schema import BOOKS, Roles, filter_not_null
from shelfrank.sources.scratch import RollingTable, materialize


def count_rows_per_id(rows: DataFrame, key: str) -> DataFrame:
    """Count rows per non-null id as ``n_rows``, including duplicates."""
    return filter_not_null(rows, key).groupBy(key).agg(count("*").alias("n_rows"))


def unpivot_ids(
    rows: DataFrame, *passthrough_cols: str, roles: Roles = BOOKS
) -> DataFrame:
    """Unpivot non-null user and item ids into ``side`` and ``id`` rows, so one scan covers both."""
    side_cols = [col(column).alias(side) for side, column in roles.sides.items()]
    return filter_not_null(
        rows.unpivot(list(passthrough_cols), side_cols, "side", "id"), "id"
    )


def summarize_users(rows: DataFrame, roles: Roles = BOOKS) -> DataFrame:
    """Count each user's rows, distinct books, reads, star ratings and reviews."""
    return (
        filter_not_null(rows, roles.user)
        .groupBy(roles.user)
        .agg(
            count("*").alias("n_rows"),
            count_distinct(roles.item).alias("n_books"),
            count_if(col("is_read") == 1).alias("n_read"),
            count_if(col(roles.rating) > 0).alias("n_rated"),
            count_if(col("is_reviewed") == 1).alias("n_reviewed"),
        )
    )


def find_active_users(
    rows: DataFrame, threshold: int = 20, strict: bool = False, roles: Roles = BOOKS
) -> DataFrame:
    """Return users with at least ``threshold`` rows (strictly more if ``strict``) and their row counts."""
    return count_rows_per_id(rows, roles.user).where(
        col("n_rows") >= (threshold + 1 if strict else threshold)
    )


def materialize_user_set(users: DataFrame, roles: Roles = BOOKS) -> DataFrame:
    """Materialize the distinct non-null user ids as a lookup table."""
    return materialize(filter_not_null(users, roles.user).select(roles.user).distinct())


def filter_by_users(
    rows: DataFrame, users: DataFrame, roles: Roles = BOOKS
) -> DataFrame:
    """Keep all rows for the given users. Duplicates and nulls in ``users`` are ignored."""
    return lookup(rows, materialize_user_set(users, roles), roles.user, "semi")


def filter_active_users(
    rows: DataFrame, threshold: int = 20, strict: bool = False, roles: Roles = BOOKS
) -> DataFrame:
    """Keep all rows for the users returned by ``find_active_users``."""
    return filter_by_users(
        rows, find_active_users(rows, threshold, strict, roles), roles
    )


def attrition(activity: DataFrame, thresholds: Sequence[int]) -> DataFrame:
    """Count the users and rows each threshold removes, given per-user counts from ``count_rows_per_id``."""
    if not thresholds:
        raise ValueError("give at least one threshold")
    threshold_stats = [
        struct(
            lit(threshold).alias("threshold"),
            count("*").alias("n_users"),
            total("n_rows").alias("n_rows"),
            count_if(col("n_rows") < threshold).alias("users_removed"),
            total("n_rows", col("n_rows") < threshold).alias("rows_removed"),
        )
        for threshold in thresholds
    ]
    return (
        activity.agg(array(*threshold_stats).alias("losses"))
        .select(inline("losses"))
        .withColumn("pct_users_removed", percentage("users_removed", "n_users"))
        .withColumn("pct_rows_removed", percentage("rows_removed", "n_rows"))
    )


def survival_curve(rows: DataFrame, roles: Roles = BOOKS) -> DataFrame:
    """Count the users, rows and books retained at each threshold where one of those counts changes.

    A book is retained as long as its most active user is, so each book is counted once rather than
    once per threshold. N rows have fewer than sqrt(2N) distinct per-user counts, which bounds the
    size of the unpartitioned window used for the running totals.
    """
    activity = materialize(
        count_rows_per_id(rows, roles.user).withColumnRenamed("n_rows", "threshold")
    )
    interactions = lookup(
        filter_not_null(rows, roles.item).select(*roles.pair), activity, roles.user
    )
    item_max_thresholds = interactions.groupBy(roles.item).agg(
        F.max("threshold").alias("threshold")
    )
    counts_by_threshold = (
        activity.selectExpr("threshold", "1 AS users", "0 AS books")
        .unionByName(
            item_max_thresholds.selectExpr("threshold", "0 AS users", "1 AS books")
        )
        .groupBy("threshold")
        .agg(F.sum("users").alias("users"), F.sum("books").alias("books"))
    )
    cumulative_window = Window.orderBy(desc("threshold")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    return counts_by_threshold.select(
        "threshold",
        F.sum("users").over(cumulative_window).alias("users_kept"),
        F.sum(col("users") * col("threshold"))
        .over(cumulative_window)
        .alias("rows_kept"),
        F.sum("books").over(cumulative_window).alias("books_kept"),
    )


def filter_k_core(
    rows: DataFrame,
    user_threshold: int = 20,
    item_threshold: int = 20,
    roles: Roles = BOOKS,
) -> DataFrame:
    """Keep the largest set of rows in which every user and every item meets its threshold.

    Rows are aggregated to one count per user-item pair. Users and items are then pruned alternately
    until convergence. Each iteration reads only the pairs left by the previous one, then releases them.
    """
    spark = rows.sparkSession
    rows = filter_not_null(rows, *roles.pair)
    thresholds = {roles.user: user_threshold, roles.item: item_threshold}
    with RollingTable(spark) as pairs_table, RollingTable(spark) as removed_table:
        pairs, pending_keys = pairs_table.store(
            rows.groupBy(*roles.pair).count()
        ), list(roles.pair)
        while pending_keys:
            key = pending_keys.pop(0)
            row_counts = pairs.groupBy(key).agg(F.sum("count").alias("n_rows"))
            removed_ids = removed_table.store(
                row_counts.where(col("n_rows") < thresholds[key]).select(key)
            )
            if not removed_ids.isEmpty():
                pairs = pairs_table.advance(
                    lambda: lookup(pairs, removed_ids, key, "anti")
                )
                pending_keys = [other for other in roles.pair if other != key]
        return lookup_each(
            rows,
            {key: materialize(pairs.select(key).distinct()) for key in roles.pair},
            "semi",
        )
