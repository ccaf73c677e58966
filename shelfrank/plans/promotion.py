"""Train a candidate model and promote it only if it outperforms the served model on recent ratings."""

from __future__ import annotations

import secrets
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from shelfrank.functions.draws import SEED
from shelfrank.functions.numbers import double_literal, dot_product
from shelfrank.operators.errors import root_mean_square
from shelfrank.operators.factorization import AlsSettings, fit_factors
from shelfrank.operators.merging import apply_changes
from shelfrank.operators.model import FactorModel
from shelfrank.operators.skew import lookup_each
from shelfrank.plans.models import SavedModel
from shelfrank.schema import (
    BOOKS,
    CHANGES_SCHEMA,
    filter_complete_ratings,
    conform_to_schema,
    filter_not_null,
)
from shelfrank.sources.history import append_history
from shelfrank.sources.scratch import materialize, create_scratch_folder, scratch_scope
from shelfrank.sources.tables import read_table, replace_table, small_table

_PROMOTION_RECORD_SCHEMA = (
    "run_id long, data_path string, changes_path string, model_path string, cut_off timestamp_ntz, als_rank int,"
    " reg_param double, iterations int, seed long, served_rmse double, candidate_rmse double, promoted boolean"
)


def retrain_and_promote(
    spark: SparkSession,
    data_path: str,
    changes_path: str,
    model_path: str,
    history_path: str,
    cut_off: str,
    rank: int = 10,
    reg_param: float = 0.1,
    iterations: int = 5,
    seed: int = SEED,
) -> DataFrame:
    """Train a candidate on the ratings as of ``cut_off`` and promote it if its RMSE is below the saved model's.

    ``cut_off`` is an ISO 8601 timestamp, in UTC unless it includes an offset. Changes at or after it form
    the holdout set, and both models are evaluated on the rows that both can score. The run is logged
    regardless of the outcome. Returns each holdout row with both predictions, both RMSEs and a ``promoted`` flag.
    """
    settings = AlsSettings(rank, reg_param, iterations, seed)
    cutoff_time = _to_naive_utc(cut_off)
    saved_model = SavedModel(spark, model_path)
    changes = conform_to_schema(read_table(spark, changes_path), CHANGES_SCHEMA)
    is_holdout = coalesce(
        col("changed_at") >= lit(cutoff_time.isoformat()).cast("timestamp_ntz"),
        lit(False),
    )
    holdout = (
        filter_complete_ratings(changes.where(is_holdout))
        .select("change_id", *BOOKS.pair, BOOKS.rating)
        .distinct()
    )

    served_model = saved_model.load()
    scored_path = f"{create_scratch_folder(spark)}/scored"
    with scratch_scope(spark):
        candidate_model = fit_factors(
            apply_changes(read_table(spark, data_path), changes.where(~is_holdout)),
            settings,
        )
        scored = replace_table(
            _predict(
                materialize(holdout),
                {"served": served_model, "candidate": candidate_model},
            ),
            scored_path,
        )
        prediction_cols = ["served_prediction", "candidate_prediction"]
        residuals = (
            col(BOOKS.rating) - col(name).cast("double") for name in prediction_cols
        )
        served_rmse, candidate_rmse = (
            filter_not_null(scored, *prediction_cols)
            .agg(*map(root_mean_square, residuals))
            .collect()[0]
        )
        promoted = served_rmse is not None and candidate_rmse < served_rmse
        if promoted:
            saved_model.save(candidate_model)

    run_metadata = (
        secrets.randbits(63),
        data_path,
        changes_path,
        model_path,
        cutoff_time,
        rank,
        reg_param,
        iterations,
        seed,
    )
    append_history(
        small_table(
            spark,
            [(*run_metadata, served_rmse, candidate_rmse, promoted)],
            _PROMOTION_RECORD_SCHEMA,
        ),
        history_path,
    )
    rmse_cols = {
        "served_rmse": double_literal(served_rmse),
        "candidate_rmse": double_literal(candidate_rmse),
    }
    return scored.withColumns({**rmse_cols, "promoted": lit(promoted)})


def _to_naive_utc(iso_timestamp: str) -> datetime:
    parsed = datetime.fromisoformat(iso_timestamp)
    return parsed.astimezone(UTC).replace(tzinfo=None) if parsed.tzinfo else parsed


def _predict(changes: DataFrame, models: dict[str, FactorModel]) -> DataFrame:
    """Score the changes with two models, combining their factors first to join the changes only once per key."""
    factors_by_key = {}
    for key, side in zip(BOOKS.pair, ("users", "items")):
        left_factors, right_factors = (
            getattr(model, side).toDF(key, f"{name}_{side}")
            for name, model in models.items()
        )
        factors_by_key[key] = materialize(left_factors.join(right_factors, key, "full"))
    prediction_cols = (
        dot_product(f"{name}_users", f"{name}_items", model.rank)
        .cast("float")
        .alias(f"{name}_prediction")
        for name, model in models.items()
    )
    return lookup_each(changes, factors_by_key, "left").select(
        "change_id", BOOKS.rating, *prediction_cols
    )
