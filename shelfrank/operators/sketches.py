"""Low-cost cardinality and skew estimates for rating tables, using fixed-size sketches."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    when,
    xxhash64,
)

from shelfrank.functions.numbers import total
from shelfrank.operators.activity import unpivot_ids
from shelfrank.operators.merging import union_with_label
from shelfrank.operators.profiling import one_row_each
from shelfrank.schema import BOOKS, Roles

# 2^14 registers give a standard error of 0.8%.
_HLL_BITS = 14
_MERGE_GROUPS = 256
_QUANTILE_ACCURACY = 10_000


def _merge_group() -> Column:
    """Return the grouping key for a two-stage merge, so no single task receives one sketch per input file."""
    return (spark_partition_id() % _MERGE_GROUPS).alias("_merge_group")


def estimate_sizes(
    tables: Mapping[str, DataFrame],
    combined_label: str = "both",
    label_col: str = "source_table",
    roles: Roles = BOOKS,
) -> DataFrame:
    """Return exact row counts and approximate distinct user, book and pair counts, per table and combined.

    Each table is scanned once; the combined estimates come from merging the HyperLogLog sketches.
    """
    keys_by_metric = {
        "n_users": [roles.user],
        "n_books": [roles.item],
        "n_pairs": roles.pair,
    }

    def build_sketch(keys: Sequence[str]) -> Column:
        keys_not_null = expr(" AND ".join(f"`{key}` IS NOT NULL" for key in keys))
        return hll_sketch_agg(when(keys_not_null, xxhash64(*keys)), _HLL_BITS)

    def build_metrics(condition: Column) -> list[Column]:
        merged = {
            name: hll_union_agg(when(condition, col(name)), True)
            for name in keys_by_metric
        }
        estimates = [
            hll_sketch_estimate(sketch).alias(name) for name, sketch in merged.items()
        ]
        return [total("n_rows", condition).alias("n_rows"), *estimates]

    combined_df = union_with_label(
        {name: table.select(*roles.pair) for name, table in tables.items()}, label_col
    )
    sketches = combined_df.groupBy(label_col, _merge_group()).agg(
        count("*").alias("n_rows"),
        *(build_sketch(keys).alias(name) for name, keys in keys_by_metric.items()),
    )
    metrics_by_table = {name: build_metrics(col(label_col) == name) for name in tables}
    return one_row_each(
        sketches,
        label_col,
        {**metrics_by_table, combined_label: build_metrics(lit(True))},
    )


def activity_quantiles(
    df: DataFrame, percents: Sequence[int], roles: Roles = BOOKS
) -> DataFrame:
    """Estimate percentiles of the row counts per user and per book, without a global sort."""
    activity = unpivot_ids(df, roles=roles).groupBy("side", "id").count()
    quantiles = percentile_approx(
        "count", [percent / 100 for percent in percents], _QUANTILE_ACCURACY
    )
    stats_by_side = activity.groupBy("side").agg(
        count("*").alias("n_ids"), quantiles.alias("activity")
    )
    exploded_quantiles = inline(
        arrays_zip(lit(list(percents)).alias("pct"), "activity")
    )
    return stats_by_side.select("side", "n_ids", exploded_quantiles).select(
        "side", "pct", "n_ids", "activity"
    )


def find_heavy_hitters(
    df: DataFrame, share: float = 0.002, roles: Roles = BOOKS
) -> DataFrame:
    """Find users and books that account for at least ``share`` of all rows, in one scan that shuffles only sketches.

    Ids below half the threshold are never returned, and the count error is under a quarter of the threshold.
    """
    if not 0.0001 <= share <= 1:
        raise ValueError(f"share must lie between 0.0001 and 1, not {share!r}")
    # A frequent-items sketch that tracks m items has an error of at most 3.5 / m of the row count.
    max_tracked = math.ceil(16 / share)
    top_k = math.ceil(2 / share)
    id_cols = [col(column).alias(side) for side, column in roles.sides.items()]
    most_frequent = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {top_k})"
    )
    return (
        df.unpivot([], id_cols, "side", "id")
        .groupBy("side", _merge_group())
        .agg(
            count("*").alias("n_all"),
            expr(f"approx_top_k_accumulate(id, {max_tracked}) AS sketch"),
        )
        .groupBy("side")
        .agg(F.sum("n_all").alias("n_all"), most_frequent.alias("largest"))
        .select("side", "n_all", inline("largest"))
        .where(
            col("item").isNotNull() & (col("count") >= col("n_all") * (0.75 * share))
        )
        .select("side", col("item").alias("id"), col("count").alias("n_rows"))
    )
