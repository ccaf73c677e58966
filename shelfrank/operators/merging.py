"""Merge batches of interactions: union, subtract, deduplicate and upsert."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, struct

from shelfrank.operators.skew import fits_broadcast, anti_join_keys
from shelfrank.schema import BOOKS, Roles, filter_not_null
from shelfrank.sources.scratch import materialize

# Changes are ordered by timestamp (nulls first), with the change id as a tiebreaker.
CHANGE_ORDER = ("changed_at", "change_id")


def union_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name, keeping duplicates."""
    tables = list(tables)
    if not tables:
        raise ValueError("give at least one table")
    return reduce(DataFrame.unionByName, tables)


def union_with_label(tables: Mapping[object, DataFrame], label_col: str) -> DataFrame:
    """Union the tables, prepending a column that identifies each row's source table."""
    return union_tables(
        table.select(lit(label).alias(label_col), "*")
        for label, table in tables.items()
    )


def except_distinct(df: DataFrame, other: DataFrame) -> DataFrame:
    """Return the distinct rows of ``df`` that are not in ``other``, using null-safe equality.

    ``subtract`` would shuffle all duplicates of a row to one task; grouping aggregates them map-side
    first. When ``df`` is small enough to broadcast, a semi join also filters ``other`` during the scan.
    """
    columns = df.columns
    df, other = materialize(df.distinct()), other.select(*columns)
    if fits_broadcast(df):
        other = other.join(
            broadcast(df),
            [other[name].eqNullSafe(df[name]) for name in columns],
            "semi",
        )
    grouped = union_with_label({False: df, True: other}, "_other").groupBy(*columns)
    return (
        grouped.agg(F.max("_other").alias("_other"))
        .where(~col("_other"))
        .drop("_other")
    )


def deduplicate_pairs(
    df: DataFrame,
    value_cols: Sequence[str],
    by: Sequence[str] = (),
    roles: Roles = BOOKS,
) -> DataFrame:
    """Deduplicate by user and item, returning the maximum of each value column and the row count ``n_rows``."""
    max_exprs = [F.max(name).alias(name) for name in value_cols]
    return (
        filter_not_null(df, *roles.pair)
        .groupBy(*by, *roles.pair)
        .agg(*max_exprs, count("*").alias("n_rows"))
    )


def get_latest_changes(changes: DataFrame, roles: Roles = BOOKS) -> DataFrame:
    """Return the full latest change record for each user and item, including any null values."""
    value_cols = [
        name for name in changes.columns if name not in (*roles.pair, *CHANGE_ORDER)
    ]
    latest_record = F.max(struct(*CHANGE_ORDER, *value_cols)).alias("_newest")
    latest_changes = (
        filter_not_null(changes, *roles.pair).groupBy(*roles.pair).agg(latest_record)
    )
    return latest_changes.select(*roles.pair, "_newest.*").select(*changes.columns)


def upsert_pairs(
    target: DataFrame, updates: DataFrame, roles: Roles = BOOKS
) -> DataFrame:
    """Upsert the materialized ``updates`` by user and item, replacing all matching rows in ``target``."""
    unchanged = anti_join_keys(target, updates.select(*roles.pair))
    return unchanged.unionByName(updates, allowMissingColumns=True)


def apply_changes(
    target: DataFrame, changes: DataFrame, roles: Roles = BOOKS
) -> DataFrame:
    """Upsert the latest change for each user and item, replacing all matching rows in ``target``.

    The result keeps ``changed_at`` and ``change_id``, which are null on unchanged rows. Later merges
    compare incoming changes with those already applied, so a late or replayed batch can't overwrite
    a newer change.
    """
    if "change_id" in target.columns:
        changes = changes.unionByName(filter_not_null(target, "change_id"))
        target = target.where(col("change_id").isNull())
    return upsert_pairs(target, materialize(get_latest_changes(changes, roles)), roles)
