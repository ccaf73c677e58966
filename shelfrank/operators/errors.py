"""Rating prediction error metrics: RMSE, MAE and R-squared, overall and by segment.

Errors are pooled over rows, not averaged per user, and computed in double precision. Undefined
metrics are null.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    posexplode,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)

from shelfrank.functions.numbers import is_finite, total
from shelfrank.operators.activity import count_rows_per_id
from shelfrank.operators.merging import deduplicate_pairs
from shelfrank.operators.topk import first_k, summarise_top_scores
from shelfrank.schema import (
    BOOKS,
    MAX_RATING,
    Roles,
    filter_complete_ratings,
    require_columns,
)


def filter_evaluable_rows(scored: DataFrame, roles: Roles = BOOKS) -> DataFrame:
    """Keep the rows that have a user, an item, a rating and a finite prediction."""
    return filter_complete_ratings(
        require_columns(scored, [roles.prediction]), roles
    ).where(is_finite(roles.prediction))


def residual(roles: Roles = BOOKS) -> Column:
    """Return the rating minus the prediction."""
    return col(roles.rating).cast("double") - col(roles.prediction).cast("double")


def root_mean_square(values: Column) -> Column:
    """Return a root mean square aggregate, which is the RMSE when ``values`` are residuals."""
    return sqrt(avg(values**2))


def error_sums(roles: Roles = BOOKS, weight: Column | int = 1) -> list[Column]:
    """Return the partial aggregates used by ``pooled_errors``, counting each row ``weight`` times."""
    rating = col(roles.rating).cast("double")
    terms = {
        "squared": residual(roles) ** 2,
        "absolute": F.abs(residual(roles)),
        "stars": rating,
        "squares": rating**2,
    }
    sums = [F.sum(term * weight).alias(name) for name, term in terms.items()]
    return [*sums, F.min(rating).alias("lowest"), F.max(rating).alias("highest")]


def pooled_errors() -> list[Column]:
    """Return aggregates that combine ``n_rows`` and ``error_sums`` into ``n_rows``, ``rmse``, ``mae`` and ``r2``."""

    def pooled_mean(name: str) -> Column:
        return F.sum(name) / F.sum("n_rows")

    variance = when(
        F.min("lowest") < F.max("highest"),
        pooled_mean("squares") - pooled_mean("stars") ** 2,
    )
    return [
        total("n_rows").alias("n_rows"),
        sqrt(pooled_mean("squared")).alias("rmse"),
        pooled_mean("absolute").alias("mae"),
        (1 - try_divide(pooled_mean("squared"), variance)).alias("r2"),
    ]


def top_k_errors(
    scored: DataFrame,
    k: int = 10,
    by: Sequence[str] = (),
    keep_ties: bool = True,
    roles: Roles = BOOKS,
) -> DataFrame:
    """Compute ``rmse``, ``mae`` and ``r2`` over each user's ``k`` highest predictions.

    Ties at the cutoff are all kept if ``keep_ties``, and otherwise go to the lower item id. ``n_users``
    and ``n_rows`` count the users and rows evaluated. Returns one row per ``by`` group.
    """
    rows = filter_evaluable_rows(scored, roles)
    user_keys = [*by, roles.user]
    if not keep_ties:
        rows = first_k(
            rows, user_keys, [col(roles.prediction).desc(), roles.item, roles.rating], k
        )
    sums_by_score = summarise_top_scores(
        rows, user_keys, roles.prediction, k, error_sums(roles)
    )
    return sums_by_score.groupBy(*by).agg(
        count_if(col("rank") == 1).alias("n_users"), *pooled_errors()
    )


def errors_by_rating(
    scored: DataFrame, by: Sequence[str] = (), roles: Roles = BOOKS
) -> DataFrame:
    """Compute the row count, count of predictions above ``MAX_RATING``, mean prediction and RMSE per true rating."""
    prediction = col(roles.prediction).cast("double")
    return (
        filter_evaluable_rows(scored, roles)
        .groupBy(*by, roles.rating)
        .agg(
            count("*").alias("n_rows"),
            count_if(prediction > MAX_RATING).alias("n_above_scale"),
            avg(prediction).alias("mean_prediction"),
            root_mean_square(residual(roles)).alias("rmse"),
        )
    )


def errors_by_activity(
    scored: DataFrame,
    interactions: DataFrame,
    thresholds: Sequence[int] = (20, 500),
    by: Sequence[str] = (),
    roles: Roles = BOOKS,
) -> DataFrame:
    """Compute RMSE and MAE per activity band, bucketing users at ``thresholds`` by row count in ``interactions``."""
    if not thresholds:
        raise ValueError("give at least one threshold")
    thresholds = sorted(thresholds)
    activity = coalesce("activity", lit(0))
    band = when(activity < thresholds[0], f"under_{thresholds[0]}")
    for low, high in pairwise(thresholds):
        band = band.when(activity < high, f"{low}_to_{high - 1}")

    per_user = (
        filter_evaluable_rows(scored, roles)
        .groupBy(*by, roles.user)
        .agg(count("*").alias("n_rows"), *error_sums(roles))
    )
    return (
        per_user.join(
            count_rows_per_id(interactions, roles.user).toDF(roles.user, "activity"),
            roles.user,
            "left",
        )
        .groupBy(*by, band.otherwise(f"{thresholds[-1]}_plus").alias("activity_band"))
        .agg(count("*").alias("n_users"), *pooled_errors())
        .drop("r2")
    )


def compare_models(
    scored: DataFrame, model_col: str, tolerance: float = 1e-9, roles: Roles = BOOKS
) -> DataFrame:
    """Compare each pair of models in ``model_col`` on the user-item pairs that both scored.

    A model wins for a user if its sum of squared errors is lower by more than ``tolerance``.
    Rows are deduplicated first, so each user-item pair has at most one error per model.
    """
    deduplicated = deduplicate_pairs(
        filter_evaluable_rows(scored, roles),
        [roles.rating, roles.prediction],
        [model_col],
        roles,
    )
    model_error = struct(
        col(model_col).alias("model"), (residual(roles) ** 2).alias("squared")
    )
    paired_errors = (
        deduplicated.groupBy(*roles.pair)
        .agg(sort_array(collect_list(model_error)).alias("entries"))
        .select(roles.user, "entries", posexplode("entries").alias("at", "a"))
        .select(
            roles.user,
            "a",
            explode(F.slice("entries", col("at") + 2, size("entries"))).alias("b"),
        )
    )
    model_pair_cols = [col("a.model").alias("model_a"), col("b.model").alias("model_b")]
    per_user = paired_errors.groupBy(*model_pair_cols, roles.user).agg(
        count("*").alias("pairs"),
        F.sum("a.squared").alias("squared_a"),
        F.sum("b.squared").alias("squared_b"),
        F.sum(col("b.squared") - col("a.squared")).alias("lead_a"),
    )
    return per_user.groupBy("model_a", "model_b").agg(
        F.sum("pairs").alias("n_pairs"),
        count("*").alias("n_users"),
        sqrt(F.sum("squared_a") / F.sum("pairs")).alias("rmse_a"),
        sqrt(F.sum("squared_b") / F.sum("pairs")).alias("rmse_b"),
        count_if(col("lead_a") > tolerance).alias("wins_a"),
        count_if(col("lead_a") < -tolerance).alias("wins_b"),
        count_if(F.abs("lead_a") <= tolerance).alias("n_ties"),
    )
