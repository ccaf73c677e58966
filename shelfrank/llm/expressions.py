"""Expression helpers for operators implemented with built-in DataFrame functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    first,
    spark_partition_id,
    transform,
)

HAS_WORD = r"[^\x20\x09-\x0D]"
WORD = f"{HAS_WORD}+"


def has_word(text: Column) -> Column:
    """Check whether ``text`` contains anything but ASCII whitespace. Usually short-circuits on the first character."""
    return (F.ascii(text) > ord(" ")) | text.rlike(HAS_WORD)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it repeatedly or in a loop."""
    return transform(array(value), lambda bound: body(bound))[0]


def projection_barrier(value: Column) -> Column:
    """Wrap ``value`` so Spark evaluates it once as its own column instead of inlining it downstream."""
    return explode(array(value))


def pushdown_barrier(value: Column) -> Column:
    """Stop downstream filters from recomputing an integer ``value``. Cheaper per row than ``projection_barrier``.

    Spark does not push filters below a partition-dependent column, so this adds a no-op dependency on the partition id.
    """
    return value.bitwiseOR(spark_partition_id().bitwiseAND(0))


def aggregate_by_key(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Aggregate by ``key`` so the result can be joined back to a DataFrame that may have hot keys.

    Spark splits skewed join partitions only if both sides come directly from a shuffle.
    Returning the key as an aggregate of itself forces a separate shuffle on this side.
    """
    return (
        df.groupBy(col(key).alias("_group"))
        .agg(first(key).alias(key), *aggregates)
        .drop("_group")
    )
