"""Precision, average precision and NDCG at a cut-off k, with binary relevance.

Held-out evaluation ranks only a user's own scored items by prediction, breaking ties by ascending id.
An item is relevant if fewer than k of those items have a higher rating. For a user with n <= k items,
precision is therefore n / k and the other two metrics are 1, regardless of the model. ``list_metrics``
evaluates recommendations from the whole catalogue instead.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    lit,
    sort_array,
    struct,
    try_divide,
    when,
)

from shelfrank.functions.draws import SEED
from shelfrank.operators.activity import count_rows_per_id
from shelfrank.operators.errors import filter_evaluable_rows
from shelfrank.operators.merging import deduplicate_pairs
from shelfrank.operators.skew import fits_broadcast
from shelfrank.operators.topk import first_k, top_k_with_ties
from shelfrank.schema import BOOKS, Roles, require_positive
from shelfrank.sources.scratch import materialize


def user_metrics(
    predictions: DataFrame,
    cutoffs: Sequence[int] = (10,),
    by: Sequence[str] = (),
    keep_ties: bool = True,
    roles: Roles = BOOKS,
) -> DataFrame:
    """Compute ``n_books``, ``n_relevant``, ``n_hits`` and the three metrics per user and cut-off ``top_k``.

    User-item pairs are deduplicated to their maximum rating and prediction. However many items a user
    has, a task receives only their top predictions and one count per distinct rating. If ``keep_ties``
    is false, at most k items are relevant, with rating ties broken by ascending id.
    """
    if not cutoffs:
        raise ValueError("give at least one cut-off")
    require_positive(k=min(cutoffs))
    user_keys = [*by, roles.user]
    pairs = _deduplicate_scored_pairs(predictions, by, roles)
    if not keep_ties:
        pairs = _break_rating_ties(pairs, user_keys, max(cutoffs), roles)

    top_predictions = first_k(
        pairs, user_keys, [col(roles.prediction).desc(), roles.item], max(cutoffs)
    )
    ranked_lists = top_predictions.groupBy(*user_keys).agg(
        sort_array(
            collect_list(struct("place", col(roles.rating).alias("rating")))
        ).alias("placed")
    )

    # Counting predictions stops that column being pruned from this branch, so both branches share one shuffle.
    rating_counts = pairs.groupBy(*user_keys, roles.rating).agg(
        count(roles.prediction).alias("n")
    )
    rating_window = Window.partitionBy(*user_keys).orderBy(col(roles.rating).desc())
    is_relevant = col("rated_higher") < col("top_k")
    cutoff_stats = (
        rating_counts.withColumn(
            "rated_higher", F.sum("n").over(rating_window) - col("n")
        )
        .withColumn("top_k", explode(lit(sorted(set(cutoffs)))))
        .groupBy(*user_keys, "top_k")
        .agg(
            F.sum("n").alias("n_books"),
            F.sum(when(is_relevant, col("n"))).alias("n_relevant"),
            F.min(when(is_relevant, col(roles.rating))).alias("lowest_relevant"),
        )
    )
    hits = expr(
        "filter(placed, book -> book.place <= top_k AND book.rating >= lowest_relevant).place"
    )
    user_hits = cutoff_stats.join(ranked_lists, user_keys).withColumn("hits", hits)
    return user_hits.select(
        *user_keys, "top_k", "n_books", "n_relevant", *_metrics_from_hits()
    )


def mean_metrics(
    per_user: DataFrame, by: Sequence[str] = (), extra_aggs: Sequence[Column] = ()
) -> DataFrame:
    """Compute ``n_users`` and the unweighted means ``precision_at_k``, ``map_at_k`` and ``ndcg_at_k`` at one cut-off."""
    return per_user.groupBy(*by).agg(
        count("*").alias("n_users"),
        *extra_aggs,
        # Divide integer totals so that two models with the same hit count tie exactly.
        try_divide(F.sum("n_hits"), F.sum("top_k")).alias("precision_at_k"),
        avg("average_precision").alias("map_at_k"),
        avg("ndcg_at_k").alias("ndcg_at_k"),
    )


def ranking_metrics(
    predictions: DataFrame,
    k: int = 10,
    by: Sequence[str] = (),
    keep_ties: bool = True,
    roles: Roles = BOOKS,
) -> DataFrame:
    """Compute ``mean_metrics`` at ``k``, plus ``n_short_users``: users with at most k items, on whom all models tie."""
    n_short_users = count_if(col("n_books") <= k).alias("n_short_users")
    return mean_metrics(
        user_metrics(predictions, [k], by, keep_ties, roles), by, [n_short_users]
    )


def list_metrics(
    recommendations: DataFrame, ground_truth: DataFrame, k: int, roles: Roles = BOOKS
) -> DataFrame:
    """Evaluate recommendations ranked by a one-based ``place``, returning one row per user with relevant items.

    ``ground_truth`` holds the relevant user-item pairs and must be materialized and distinct.
    """
    relevant_pairs = (
        broadcast(ground_truth) if fits_broadcast(ground_truth) else ground_truth
    )
    hits = (
        recommendations.where(col("place") <= k)
        .join(relevant_pairs, roles.pair, "semi")
        .select(roles.user, "place")
    )
    user_hits = (
        hits.unionByName(
            count_rows_per_id(ground_truth, roles.user), allowMissingColumns=True
        )
        .groupBy(roles.user)
        .agg(
            F.max("n_rows").alias("n_relevant"),
            sort_array(collect_list("place")).alias("hits"),
        )
    )
    return user_hits.withColumn("top_k", lit(k)).select(
        roles.user, "top_k", "n_relevant", *_metrics_from_hits()
    )


def predicted_and_actual_lists(
    predictions: DataFrame, k: int = 10, by: Sequence[str] = (), roles: Roles = BOOKS
) -> DataFrame:
    """Return each user's top ``k`` items by prediction (``predicted_books``) and by rating (``actual_books``).

    Ties at the cut-off are kept, so a list can grow to the size of the catalogue. The lists are for
    inspection only and are not built when computing metrics.
    """
    user_keys = [*by, roles.user]
    pairs = materialize(_deduplicate_scored_pairs(predictions, by, roles))

    def collect_top_items(score_col: str, output_col: str) -> DataFrame:
        ranked = sort_array(collect_list(struct("rank", roles.item)))
        return (
            top_k_with_ties(pairs, user_keys, score_col, k)
            .groupBy(*user_keys)
            .agg(ranked[roles.item].alias(output_col))
        )

    return collect_top_items(roles.prediction, "predicted_books").join(
        collect_top_items(roles.rating, "actual_books"), user_keys
    )


def bootstrap_precision_interval(
    per_user: DataFrame,
    by: Sequence[str],
    resamples: int = 1000,
    confidence: float = 0.95,
    seed: int = SEED,
) -> DataFrame:
    """Compute the mean precision of ``user_metrics`` at one cut-off, with a percentile bootstrap confidence interval.

    Precision takes at most k + 1 distinct values. Sampling users with replacement is therefore one
    multinomial draw over those values, and its cost is independent of the number of users.
    """
    require_positive(resamples=resamples)
    if not 0 < confidence < 1:
        raise ValueError(f"confidence must lie between 0 and 1, not {confidence!r}")

    def bootstrap_group(histogram: pa.Table) -> pa.Table:
        histogram = histogram.sort_by("precision_at_k")
        values = np.asarray(histogram["precision_at_k"])
        counts = np.asarray(histogram["count"])
        n_users = counts.sum()
        means = (
            np.random.default_rng(seed).multinomial(
                n_users, counts / n_users, resamples
            )
            @ values
            / n_users
        )
        low, high = np.quantile(
            means.clip(0, 1), [(1 - confidence) / 2, (1 + confidence) / 2]
        )
        stats = {
            "n_users": n_users,
            "precision_at_k": counts @ values / n_users,
            "ci_low": low,
            "ci_high": high,
        }
        return pa.table(
            {name: histogram[name][:1] for name in by}
            | {name: [x] for name, x in stats.items()}
        )

    schema = per_user.select(*by).schema.toDDL()
    schema += f"{',' if by else ''} n_users long, precision_at_k double, ci_low double, ci_high double"
    return (
        per_user.groupBy(*by, "precision_at_k")
        .count()
        .groupBy(*by)
        .applyInArrow(bootstrap_group, schema)
    )


def _deduplicate_scored_pairs(
    predictions: DataFrame, by: Sequence[str], roles: Roles
) -> DataFrame:
    return deduplicate_pairs(
        filter_evaluable_rows(predictions, roles),
        [roles.rating, roles.prediction],
        by,
        roles,
    ).drop("n_rows")


def _break_rating_ties(
    pairs: DataFrame, user_keys: Sequence[str], k: int, roles: Roles
) -> DataFrame:
    """Replace the ratings of each user's ``k`` top-rated items with ``k`` down to 1, and all others with 0."""
    top_rated = first_k(
        pairs, user_keys, [col(roles.rating).desc(), roles.item], k
    ).select(*user_keys, roles.item, "place")
    ranked = pairs.join(top_rated, [*user_keys, roles.item], "left")
    return ranked.withColumn(roles.rating, coalesce(k + 1 - col("place"), lit(0))).drop(
        "place"
    )


def _metrics_from_hits() -> list[Column]:
    """Build the metric columns from ``top_k``, ``n_relevant`` and ``hits`` (hit positions in ascending order)."""

    def array_sum_sql(array_expr: str) -> str:
        return f"aggregate({array_expr}, 0D, (so_far, term) -> so_far + term)"

    max_hits = "least(top_k, n_relevant)"
    precision_sum = array_sum_sql(
        "transform(hits, (place, earlier) -> (earlier + 1) / place)"
    )
    dcg = array_sum_sql("transform(hits, place -> 1 / ln(place + 1))")
    ideal_dcg = array_sum_sql(
        f"transform(sequence(1, {max_hits}), place -> 1 / ln(place + 1))"
    )
    return [
        expr("size(hits) AS n_hits"),
        expr("size(hits) / top_k AS precision_at_k"),
        expr(f"{precision_sum} / {max_hits} AS average_precision"),
        expr(f"{dcg} / {ideal_dcg} AS ndcg_at_k"),
    ]
