"""Top-k rows per group, with or without ties at the cutoff."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from shelfrank.operators.skew import lookup
from shelfrank.schema import filter_not_null, require_positive
from shelfrank.sources.scratch import materialize


def first_k(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1. ``order_by`` must be a total order.

    To limit skew, each group is reduced to ``k`` rows per input partition before it is shuffled to a
    single task. Spark does this automatically for ``k`` up to ``windowGroupLimitThreshold``; for
    larger values, an extra window pass is added.
    """
    require_positive(k=k)

    def limit_per_group(
        input_df: DataFrame, partition_cols: Sequence[str]
    ) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return input_df.withColumn(rank_col, row_number).where(col(rank_col) <= k)

    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = limit_per_group(
            df.withColumn("_origin", spark_partition_id()), [*group_cols, "_origin"]
        ).drop("_origin")
    return limit_per_group(df, group_cols)


def summarise_top_scores(
    df: DataFrame,
    group_cols: Sequence[str],
    score_col: str,
    k: int,
    aggregations: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate by group and score, keeping the scores that rank in the top ``k`` of their group.

    Returns one row per group and score, with ``n_rows``, the ``aggregations`` and ``rank``. Tied rows
    are partially aggregated before the shuffle, so ties do not increase the shuffle size.
    """
    score_counts = df.groupBy(*group_cols, score_col).agg(
        count("*").alias("n_rows"), *aggregations
    )
    score_desc = col(score_col).desc()
    cumulative_window = (
        Window.partitionBy(*group_cols)
        .orderBy(score_desc)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        first_k(score_counts, group_cols, [score_desc], k, "rank")
        .withColumn("rank", F.sum("n_rows").over(cumulative_window) - col("n_rows") + 1)
        .where(col("rank") <= k)
    )


def top_k_with_ties(
    df: DataFrame,
    group_cols: Sequence[str],
    score_col: str,
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top ``k`` rows of each group by ``score_col``, including ties, with their rank.

    As with SQL ``RANK``, ties share a rank and leave a gap, so a group can return far more than ``k``
    rows. The rows are therefore joined to their group's top scores instead of being sorted. Rows
    with a null group key or score are dropped.
    """
    df = filter_not_null(df, *group_cols, score_col)
    top_scores = summarise_top_scores(df, group_cols, score_col, k).select(
        *group_cols, score_col, col("rank").cast("int").alias(rank_col)
    )
    return lookup(df.drop(rank_col), materialize(top_scores), [*group_cols, score_col])
