"""Dense integer indexes for ids of any type.

Spark's ALS accepts only 32-bit ids, and ``StringIndexer`` would collect every id to the driver. Here
the key-to-index dictionary is a distributed DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, raise_error, when

from shelfrank.concurrency import map_concurrently
from shelfrank.operators.numbering import number_rows
from shelfrank.operators.skew import lookup, lookup_each
from shelfrank.schema import INT32_MAX, filter_not_null
from shelfrank.sources.scratch import materialize


def index_column_name(key: str) -> str:
    """Return the name of the index column for ``key``."""
    return f"{key}_index"


def assign_key_indexes(
    keys: DataFrame, key: str, start: int = 0, ordered: bool = True
) -> DataFrame:
    """Add a contiguous 32-bit index to a table with one row per key.

    If ``ordered``, indexes follow ascending key order (code-point order for strings), so they don't
    depend on input partitioning or row order. Otherwise the sort is skipped.
    """
    index_col = index_column_name(key)
    overflow = raise_error(f"{key} has too many distinct values for a 32-bit index")
    checked_index = when(
        col(index_col) <= INT32_MAX, col(index_col).cast("int")
    ).otherwise(overflow)
    return number_rows(keys, index_col, [key] if ordered else [], start).withColumn(
        index_col, checked_index
    )


def build_key_dictionary(
    rows: DataFrame, key: str, start: int = 0, ordered: bool = True
) -> DataFrame:
    """Map the distinct non-null values of ``key`` to indexes beginning at ``start``."""
    return assign_key_indexes(
        filter_not_null(rows, key).select(key).distinct(), key, start, ordered
    )


def next_index(dictionary: DataFrame, key: str) -> int:
    """Return the next unassigned index in ``dictionary``."""
    return (
        dictionary.agg(coalesce(F.max(index_column_name(key)), lit(-1))).collect()[0][0]
        + 1
    )


def index_new_keys(
    dictionary: DataFrame, rows: DataFrame, key: str, start: int
) -> DataFrame:
    """Index the keys in ``rows`` that are missing from ``dictionary``, in key order beginning at ``start``."""
    incoming_keys = materialize(filter_not_null(rows, key).select(key).distinct())
    # Semi-join first so that a small incoming batch doesn't trigger a shuffle of a large dictionary.
    existing_keys = lookup(dictionary.select(key), incoming_keys, key, "semi")
    return assign_key_indexes(
        incoming_keys.join(existing_keys, key, "anti"), key, start
    )


def add_index(
    rows: DataFrame,
    key: str,
    start: int = 0,
    ordered: bool = True,
    keep_nulls: bool = False,
) -> DataFrame:
    """Add ``<key>_index``. Rows with a null key are dropped, or get a null index if ``keep_nulls``."""
    return lookup(
        rows,
        build_key_dictionary(rows, key, start, ordered),
        key,
        "left" if keep_nulls else "inner",
    )


def add_indexes(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add an ordered, zero-based index for each key in turn, dropping rows where the key is null.

    Each key is indexed over the rows where all earlier keys are non-null. The dictionaries are still
    built concurrently, each from a scan of the input rather than from the preceding joins.
    """

    def build_dictionary(position: int) -> DataFrame:
        return build_key_dictionary(
            filter_not_null(rows, *keys[: position + 1]), keys[position]
        )

    dictionaries = map_concurrently(
        rows.sparkSession, build_dictionary, range(len(keys))
    )
    return lookup_each(rows, dict(zip(keys, dictionaries)))
