"""Train, tune and evaluate rating models and their baselines, and log the run history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfrank.functions.numbers import double_literal
from shelfrank.operators import baselines, selection
from shelfrank.operators.activity import filter_active_users
from shelfrank.operators.errors import top_k_errors
from shelfrank.operators.factorization import AlsSettings, Fit, RatingMatrix
from shelfrank.operators.ranking import ranking_metrics
from shelfrank.operators.splitting import TEST_FOLD, HoldOut
from shelfrank.operators.tuning import Tuning, learning_curve
from shelfrank.plans import experiments, flows
from shelfrank.plans.maintenance import log_runs
from shelfrank.plans.models import SavedModel
from shelfrank.queries import sql_parts as sql
from shelfrank.queries.catalog import (
    csv_export_path,
    json_dumps_path,
    table,
    table_path,
)
from shelfrank.sources.scratch import create_scratch_folder

_GRID = {"ranks": (5, 10, 15), "reg_params": (0.01, 0.1)}
_CHOSEN = AlsSettings(rank=5, reg_param=0.1)


def active_user_ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a rank-5 model's validation ranking metrics at k=5 for users with at least 20 interactions."""
    tuning = Tuning(
        filter_active_users(table(spark, data_dir, "interactions"), threshold=20),
        HoldOut(),
    )
    return ranking_metrics(tuning.fit(_CHOSEN, fold=0).score(tuning.held_out(0)), k=5)


def fit_rating_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a rank-5 model on all interactions, save and reload it, and return the user and book factors."""
    fitted = RatingMatrix(table(spark, data_dir, "interactions"), stored=True).fit(
        [Fit(_CHOSEN)]
    )
    saved_model = SavedModel(spark, f"{create_scratch_folder(spark)}/model")
    saved_model.save(fitted.model())
    return fitted.rating_counts().join(saved_model.load().by_side(), ["side", "id"])


def holdout_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each configuration's top-10 validation MAE and the mean-rating baseline, flagging the best."""
    trials_df = experiments.search_grid(
        spark, table_path(data_dir, "interactions"), **_GRID, metric="mae", k=10
    )
    return trials_df.selectExpr(
        *selection.CONFIGURATION,
        "n_scored",
        "baseline_mae",
        "score AS val_mae",
        "is_best",
    )


def cross_validated_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a resumable 4-fold grid search and return NDCG@10 per configuration and fold, flagging the best mean."""
    path = table_path(data_dir, "genre_interactions")
    work_path = create_scratch_folder(spark)
    trials_df = experiments.search_grid(
        spark, path, **_GRID, metric="ndcg", k=10, folds=4, work_path=work_path
    )
    return trials_df.selectExpr(
        "als_rank",
        "reg_param",
        "fold_no",
        "n_scored",
        "score AS ndcg_at_k",
        "mean_score AS mean_ndcg",
        "is_best",
    )


def refit_and_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a rank-5 model on train plus validation and return its top-500 test errors with the mean-rating baseline."""
    tuning = Tuning(table(spark, data_dir, "interactions"), HoldOut())
    errors = top_k_errors(tuning.fit(_CHOSEN).score(tuning.held_out()), k=500).first()
    coverage_df = tuning.coverage([TEST_FOLD]).selectExpr(
        "n_fit", "n_held AS n_test", "n_scored", "baseline_rmse"
    )
    return coverage_df.withColumns(
        {name: double_literal(errors[name]) for name in ("rmse", "mae", "r2")}
    )


def learning_curve_by_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the test RMSE of a rank-5 model on 1%, 10% and 100% of the users."""
    return learning_curve(table(spark, data_dir, "interactions"), [1, 10, 100], _CHOSEN)


def holdout_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune a model on validation precision@500, save and log it, and return its test predictions."""
    path = table_path(data_dir, "interactions")
    experiment = experiments.holdout_experiment(
        spark, path, **_make_output_paths(spark), **_GRID, metric="precision", k=500
    )
    return _build_test_results(experiment, "test_precision")


def cross_validated_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune a genre model on 4-fold top-500 RMSE, save and log it, and return its test predictions."""
    experiment = experiments.cross_validated_experiment(
        spark,
        table_path(data_dir, "genre_interactions"),
        **_make_output_paths(spark),
        folds=4,
        **_GRID,
        metric="rmse",
        k=500,
    )
    return _build_test_results(experiment, "test_rmse")


def csv_to_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the CSV export to Parquet, sample users, then tune and save a model. Return one row per stage."""
    csv_path = csv_export_path(spark, data_dir)
    work_path = create_scratch_folder(spark)
    stages_df = flows.csv_to_model(
        spark,
        csv_path,
        work_path,
        **_make_output_paths(spark),
        threshold=20,
        fraction=0.25,
        **_GRID,
        metric="rmse",
        k=500,
    )
    return stages_df.withColumnRenamed("score", "rmse")


def json_to_cross_validated_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert JSON lines to CSV and Parquet, index the ids, then cross-validate a model. Return one row per stage."""
    json_path = json_dumps_path(spark, data_dir)
    work_path = create_scratch_folder(spark)
    stages_df = flows.json_to_model(
        spark,
        json_path,
        work_path,
        **_make_output_paths(spark),
        folds=4,
        **_GRID,
        metric="rmse",
        k=500,
    )
    return stages_df.withColumnRenamed("score", "rmse")


def _make_output_paths(spark: SparkSession) -> dict[str, str]:
    folder = create_scratch_folder(spark)
    return {"model_path": f"{folder}/model", "history_path": f"{folder}/history"}


def _build_test_results(
    experiment: experiments.Experiment, score_column: str
) -> DataFrame:
    return experiment.predictions.select(
        "*",
        lit(experiment.best.rank).alias("best_rank"),
        lit(experiment.best.reg_param).alias("best_reg_param"),
        double_literal(experiment.test_score).alias(score_column),
    )


def damped_mean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute validation and test errors for the per-book damped mean, the baseline a factor model must beat."""
    return baselines.damped_mean_errors(
        HoldOut().label(table(spark, data_dir, "interactions")), damping=1
    )


DAMPED_MEAN_BASELINE_SQL = f"""
WITH labelled AS {sql.SPLIT_RATINGS},
means AS (
    SELECT book_id, sum(rating) / (count(*) + 1) AS prediction
    FROM labelled WHERE split = 'train' GROUP BY book_id
)
SELECT split, count(*) AS n_rows, {sql.RMSE}, {sql.MAE}, {sql.R2}
FROM labelled JOIN means USING (book_id) WHERE split <> 'train' GROUP BY split
"""


def bias_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit user and book rating biases with five alternating iterations."""
    return baselines.fit_biases(
        table(spark, data_dir, "interactions"), iterations=5, damping=1
    )


_BIAS_PASSES = ", ".join(f"""
books_{n} AS (
    SELECT book_id, count(*) AS n_ratings, sum(centred - users.bias) / (count(*) + 1) AS bias
    FROM ratings JOIN users_{n - 1} AS users USING (user_id) GROUP BY book_id
),
users_{n} AS (
    SELECT user_id, count(*) AS n_ratings, sum(centred - books.bias) / (count(*) + 1) AS bias
    FROM ratings JOIN books_{n} AS books USING (book_id) GROUP BY user_id
)""" for n in range(1, 6))
BIAS_BASELINE_SQL = f"""
WITH ratings AS (SELECT *, rating - avg(rating) OVER () AS centred FROM interactions WHERE {sql.IS_COMPLETE_RATING}),
users_0 AS (SELECT DISTINCT user_id, 0 AS bias FROM ratings), {_BIAS_PASSES}
SELECT 'user' AS side, user_id AS id, n_ratings, bias FROM users_5
UNION ALL SELECT 'book', book_id, n_ratings, bias FROM books_5
"""


def mean_score_over_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each logged configuration's validation score over its folds."""
    return selection.mean_scores(table(spark, data_dir, "tuning_trials"))


MEAN_SCORE_OVER_FOLDS_SQL = """
SELECT run_id, config_no, als_rank, reg_param, count(*) FILTER (isfinite(score)) AS n_scores,
       avg(score ORDER BY score) FILTER (isfinite(score)) AS mean_score
FROM (SELECT DISTINCT * FROM tuning_trials) GROUP BY run_id, config_no, als_rank, reg_param
"""


def best_configuration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged run's best rank and regularisation, minimising or maximising its metric as appropriate."""
    return selection.best_configurations(
        table(spark, data_dir, "tuning_runs"), mean_score_over_folds(spark, data_dir)
    )


BEST_CONFIGURATION_SQL = f"""
SELECT run_id, metric, config_no, als_rank, reg_param, mean_score
FROM tuning_runs JOIN ({MEAN_SCORE_OVER_FOLDS_SQL}) USING (run_id)
WHERE mean_score IS NOT NULL
  AND metric IN ('rmse', 'mae', 'r2', 'precisionAt', 'meanAveragePrecision', 'ndcgAt')
QUALIFY row_number() OVER (
    PARTITION BY run_id
    ORDER BY CASE WHEN metric IN ('rmse', 'mae') THEN mean_score ELSE -mean_score END,
             config_no, als_rank, reg_param) = 1
"""


def append_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append one typed record per completed run to the history table and return the table."""
    runs_path = table_path(data_dir, "tuning_runs")
    trials_path = table_path(data_dir, "tuning_trials")
    return log_runs(
        spark, runs_path, trials_path, f"{create_scratch_folder(spark)}/history"
    ).drop("config_scores")


APPEND_RUN_HISTORY_SQL = f"""
SELECT run_id, model_path, data_path, runs.metric, top_k,
       coalesce(ranks, []) AS ranks, coalesce(reg_params, []) AS reg_params,
       als_rank AS best_rank, reg_param AS best_reg_param,
       round(test_score, 4) AS test_score, round(elapsed_seconds, 2) AS elapsed_seconds
FROM tuning_runs AS runs
LEFT JOIN (SELECT run_id, list_sort(list(DISTINCT als_rank)) AS ranks,
                  list_sort(list(DISTINCT reg_param)) AS reg_params
           FROM tuning_trials GROUP BY run_id) USING (run_id)
LEFT JOIN ({BEST_CONFIGURATION_SQL}) USING (run_id)
WHERE runs.test_score IS NOT NULL
"""
