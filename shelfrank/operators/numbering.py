"""Assign consecutive row numbers without moving a whole table, or one large group, to a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
)

from shelfrank.operators.skew import Facts, lookup
from shelfrank.schema import filter_not_null
from shelfrank.sources.scratch import materialize
from shelfrank.sources.tables import small_table

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_POSITION_BITS = 33


def number_rows(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[Column | str] = (),
    start: int = 0,
) -> DataFrame:
    """Add consecutive row numbers from ``start``, in ``order_by`` order if given and arbitrary order otherwise.

    Rows are numbered within each partition, then offset by the row count of the preceding partitions.
    They are materialized between these steps, so the numbers don't change when a task is retried.
    Without ``order_by``, the rows are not shuffled.
    """
    columns = df.columns
    if order_by:
        # Using the input partition id as the last range key lets many tied rows span several partitions.
        range_partitioned = df.withColumn(
            "_origin", spark_partition_id()
        ).repartitionByRange(*order_by, "_origin")
        df = range_partitioned.sortWithinPartitions(*order_by)
    indexed = materialize(
        df.select(*columns, monotonically_increasing_id().alias("_id"))
    )
    indexed = indexed.withColumn("_partition", shiftright("_id", _POSITION_BITS))

    partition_sizes = sorted(indexed.groupBy("_partition").count().collect())
    offsets = accumulate((size for _, size in partition_sizes), initial=start)
    shifts = [
        (partition, offset - (partition << _POSITION_BITS))
        for (partition, _), offset in zip(partition_sizes, offsets)
    ]
    shifts_df = small_table(df.sparkSession, shifts, "_partition long, _shift long")
    joined = indexed.join(broadcast(shifts_df), "_partition")
    return joined.select(*columns, (col("_id") + col("_shift")).alias(output_col))


def number_parquet_rows(df: DataFrame, output_col: str) -> DataFrame:
    """Add zero-based row numbers to a Parquet table, in file order.

    ``df`` must be an unfiltered scan of the whole table. Parquet already provides each row's index within
    its file, so only the per-file row counts are sorted, and the table is neither shuffled nor copied.
    """
    indexed = df.selectExpr(
        "*", "_metadata.file_path AS _file", "_metadata.row_index AS _position"
    )
    file_offset = (F.sum("count").over(Window.orderBy("_file")) - col("count")).alias(
        "_first"
    )
    joined = lookup(
        indexed,
        materialize(indexed.groupBy("_file").count().select("_file", file_offset)),
        "_file",
    )
    return joined.select(
        *df.columns, (col("_first") + col("_position")).alias(output_col)
    )


def number_rows_within_group(
    df: DataFrame, output_col: str, group_col: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add one-based row numbers within each group. Rows with a null group key are dropped.

    Non-skewed groups use a single window function. Groups with hot keys are sorted across many tasks instead.
    """
    regular_df, hot_df = Facts(filter_not_null(df, group_col), group_col).split_hot(
        group_col
    )
    window = Window.partitionBy(group_col).orderBy(*order_by)
    numbered = regular_df.withColumn(output_col, row_number().over(window).cast("long"))
    if hot_df is None:
        return numbered
    hot_df = number_rows(hot_df, output_col, [group_col, *order_by])
    offsets = hot_df.groupBy(group_col).agg(F.min(output_col).alias("_first"))
    hot_df = hot_df.join(broadcast(offsets), group_col).withColumn(
        output_col, col(output_col) - col("_first") + 1
    )
    return numbered.unionByName(hot_df.drop("_first"))
