"""Deterministic user-level sampling and row shuffling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    isnull,
    least,
    lit,
    sequence,
    when,
    xxhash64,
)

from shelfrank.functions.draws import SEED, draw_uniform
from shelfrank.operators.activity import filter_by_users
from shelfrank.operators.numbering import number_rows
from shelfrank.schema import BOOKS, Roles, filter_not_null

_COPIES_PER_TASK = 100_000


def is_sampled(fraction: float, seed: int = SEED, roles: Roles = BOOKS) -> Column:
    """Return a predicate matching about ``fraction`` of users. Samples with the same seed are nested."""
    return draw_uniform("sample", roles.user, seed=seed).below(fraction)


def sample_users(
    df: DataFrame, fraction: float = 0.01, seed: int = SEED, roles: Roles = BOOKS
) -> DataFrame:
    """Sample users with probability ``fraction`` and keep all their rows. Requires no shuffle."""
    return filter_not_null(df, roles.user).where(is_sampled(fraction, seed, roles))


def sample_listed(
    df: DataFrame,
    users: DataFrame,
    fraction: float = 0.01,
    seed: int = SEED,
    roles: Roles = BOOKS,
) -> DataFrame:
    """Return all rows for a sample of the given ``users``."""
    return filter_by_users(df, sample_users(users, fraction, seed, roles), roles)


def matching_sample_percents(
    percents: Sequence[int], seed: int = SEED, roles: Roles = BOOKS
) -> Column:
    """Return an ascending array of the ``percents`` whose samples include the row's user."""
    if not percents:
        raise ValueError("give at least one sample size")
    matches = (
        when(is_sampled(percent / 100, seed, roles), percent)
        for percent in sorted(set(percents))
    )
    return array_compact(array(*matches))


def shuffle_rows(
    df: DataFrame, seed: int = SEED, output_col: str = "place"
) -> DataFrame:
    """Add a 1-based row number in a pseudorandom order that depends only on the data and the seed.

    Duplicate rows are distinguished by an index, so they are shuffled independently.
    """
    columns = df.columns
    # xxhash64 skips nulls, so include null flags to keep (1, null) and (null, 1) from colliding.
    sort_key = xxhash64(
        lit(seed), *columns, *(isnull(column) for column in columns), "_copy"
    )
    keyed_df = _number_duplicates(df).select(*columns, sort_key.alias("_lot"))
    return number_rows(keyed_df, output_col, ["_lot", *columns], start=1).drop("_lot")


def _number_duplicates(df: DataFrame) -> DataFrame:
    """Add a 0-based ``_copy`` index within each group of identical rows, splitting large groups across tasks."""
    grouped_df = df.groupBy(*df.columns).agg((count("*") - 1).alias("_last"))
    chunk_size = lit(_COPIES_PER_TASK).cast("long")
    first_chunks = grouped_df.withColumn("_first", lit(0).cast("long"))
    remaining_chunks = (
        grouped_df.where(col("_last") >= chunk_size)
        .withColumn("_first", explode(sequence(chunk_size, "_last", chunk_size)))
        .repartition(df.sparkSession.sparkContext.defaultParallelism)
    )
    copy_indices = sequence("_first", least("_last", col("_first") + chunk_size - 1))
    return first_chunks.unionByName(remaining_chunks).select(
        *df.columns, explode(copy_indices).alias("_copy")
    )
