"""Models tuned on the supplied tables score the right rows and beat the mean on held-out ratings."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest

from shelfrank.queries import evaluation, training
from shelfrank.queries import sql_parts as sql
from tests.support import connect_duckdb

IS_TEST = f"{sql.SPLIT} = 'test'"
QUERIES = (
    training.cross_validated_experiment,
    training.cross_validated_grid_search,
    training.json_to_cross_validated_model,
    training.holdout_experiment,
    training.csv_to_saved_model,
    training.holdout_grid_search,
    training.refit_and_test,
    training.learning_curve_by_sample,
    training.active_user_ranking_quality,
)


@pytest.fixture(scope="module")
def results(spark, small_dir):
    """Run the queries concurrently to save time and return a completed future for each."""
    with ThreadPoolExecutor(3) as pool:
        return {query: pool.submit(query, spark, small_dir) for query in QUERIES}


def scorable_ratings_sql(table, holdout_filter, train_filter):
    """Build SQL for held-out ratings whose user and book appear in the training set, with the training ``mean``."""
    return f"""(
        WITH ratings AS (SELECT user_id, book_id, rating FROM {table} WHERE {sql.IS_COMPLETE_RATING}),
        fitted AS (FROM ratings WHERE {train_filter})
        SELECT *, (SELECT avg(rating) FROM fitted) AS mean FROM ratings
        WHERE {holdout_filter} AND user_id IN (SELECT user_id FROM fitted) AND book_id IN (SELECT book_id FROM fitted)
    )"""


def compute_baseline_metrics(data_dir, ratings_sql):
    metrics_sql = "count(*), sqrt(avg((rating - mean) ** 2)), avg(abs(rating - mean))"
    return (
        connect_duckdb(data_dir)
        .sql(f"SELECT {metrics_sql} FROM {ratings_sql}")
        .fetchall()[0]
    )


def validate_and_load_predictions(data_dir, table, predictions_df):
    """Validate an experiment's predictions and return a DuckDB connection with them as the ``predictions`` view."""
    conn = connect_duckdb(data_dir)
    ratings_sql = scorable_ratings_sql(table, IS_TEST, f"NOT {IS_TEST}")
    conn.register("found", predictions_df.toArrow())
    conn.sql(
        "CREATE OR REPLACE VIEW predictions AS SELECT *, 'refitted' AS model_path FROM found"
    )
    actual, expected = (
        conn.sql(f"SELECT user_id, book_id, rating FROM {x}").fetchall()
        for x in ("found", ratings_sql)
    )
    assert Counter(actual) == Counter(expected)
    rmse, min_prediction = conn.sql(
        f"SELECT {sql.RMSE}, min(prediction) FROM found"
    ).fetchall()[0]
    assert (
        min_prediction >= 0
        and rmse < compute_baseline_metrics(data_dir, ratings_sql)[1]
    )
    return conn


def test_holdout_experiment(results, small_dir):
    predictions_df = results[training.holdout_experiment].result()
    precision = (
        validate_and_load_predictions(small_dir, "interactions", predictions_df)
        .sql(evaluation.PRECISION_AT_K_SQL)
        .fetchall()[0][-1]
    )
    assert predictions_df.first().test_precision == pytest.approx(precision)


def test_cross_validated_experiment(results, small_dir):
    predictions_df = results[training.cross_validated_experiment].result()
    top_k_sql = "FROM found QUALIFY rank() OVER (PARTITION BY user_id ORDER BY prediction DESC) <= 500"
    conn = validate_and_load_predictions(
        small_dir, "genre_interactions", predictions_df
    )
    (rmse,) = conn.sql(f"SELECT {sql.RMSE} FROM ({top_k_sql})").fetchall()[0]
    assert predictions_df.first().test_rmse == pytest.approx(rmse)


def test_holdout_grid_search(results, small_dir):
    rows = sorted(results[training.holdout_grid_search].result().collect())
    n_scored, _, baseline_mae = compute_baseline_metrics(
        small_dir,
        scorable_ratings_sql(
            "interactions", f"{sql.SPLIT} = 'val'", f"{sql.SPLIT} = 'train'"
        ),
    )
    grid = enumerate(
        (rank, reg_param) for rank in (5, 10, 15) for reg_param in (0.01, 0.1)
    )
    assert [row[:5] for row in rows] == [
        (n, *params, n_scored, pytest.approx(baseline_mae)) for n, params in grid
    ]
    (best,) = (row for row in rows if row.is_best)
    assert best.val_mae == min(row.val_mae for row in rows) < 0.8 * baseline_mae


def test_cross_validated_grid_search(results, small_dir):
    rows = results[training.cross_validated_grid_search].result().collect()
    best_rows = sorted(row for row in rows if row.is_best)
    assert len(rows) == 24 and [row.fold_no for row in best_rows] == [0, 1, 2, 3]
    assert best_rows[0].mean_ndcg == max(row.mean_ndcg for row in rows) > 0.85
    assert best_rows[0].mean_ndcg == pytest.approx(
        sum(row.ndcg_at_k for row in best_rows) / 4
    )
    for row in best_rows:
        in_fold = f"({sql.HELD_OUT} AND {sql.FOLD} = {row.fold_no})"
        holdout_sql = scorable_ratings_sql(
            "genre_interactions", in_fold, f"NOT {in_fold} AND NOT {IS_TEST}"
        )
        assert row.n_scored == compute_baseline_metrics(small_dir, holdout_sql)[0]


def test_refit_and_learning_curve_match_on_full_sample(results, small_dir):
    n_scored, baseline_rmse, _ = compute_baseline_metrics(
        small_dir, scorable_ratings_sql("interactions", IS_TEST, f"NOT {IS_TEST}")
    )
    split_counts_sql = f"SELECT count_if(NOT {IS_TEST}), count_if({IS_TEST}) FROM interactions WHERE {sql.IS_COMPLETE_RATING}"
    (refit,) = results[training.refit_and_test].result().collect()
    assert refit[:4] == (
        *connect_duckdb(small_dir).sql(split_counts_sql).fetchall()[0],
        n_scored,
        pytest.approx(baseline_rmse),
    )
    assert refit.mae <= refit.rmse < 0.8 * baseline_rmse and refit.r2 > 0

    small_sample, medium_sample, full_sample = sorted(
        results[training.learning_curve_by_sample].result().collect()
    )
    assert small_sample.n_users < medium_sample.n_users < full_sample.n_users
    assert (
        full_sample[2:5] == (refit.n_fit, n_scored, pytest.approx(baseline_rmse))
        and full_sample.rmse < 0.8 * baseline_rmse
    )


def test_active_user_ranking_quality(results, small_dir):
    metrics = results[training.active_user_ranking_quality].result().first()
    assert metrics.n_short_users < 0.1 * metrics.n_users and metrics.ndcg_at_k > 0.6


def stage_sizes(data_dir, stages):
    count_sql = "SELECT count(*), count(DISTINCT user_id) FROM ({})"
    return {
        stage: connect_duckdb(data_dir).sql(count_sql.format(stage_sql)).fetchall()[0]
        for stage, stage_sql in stages.items()
    }


def test_csv_to_model_pipeline_stages(results, small_dir):
    is_active = "count(user_id) OVER (PARTITION BY user_id) >= 20"
    subset_sql = f"FROM {sql.CSV_ROWS} QUALIFY {is_active} AND {sql.SAMPLE_DRAW} < 0.25"
    stages = {"loaded": f"FROM {sql.CSV_ROWS}", "subset": subset_sql}
    for name in ("train", "val", "test"):
        stages[name] = (
            f"FROM ({subset_sql}) WHERE {sql.IS_COMPLETE_RATING} AND {sql.SPLIT} = '{name}'"
        )
    rows = results[training.csv_to_saved_model].result().collect()
    assert {row.stage: (row.n_rows, row.n_users) for row in rows} == stage_sizes(
        small_dir, stages
    )
    assert {row.stage for row in rows if row.rmse} == {"val", "test"}


def test_json_to_model_pipeline_stages(results, small_dir):
    loaded_sql = f"FROM {sql.JSON_RECORDS}"
    stages = {
        "loaded": loaded_sql,
        "indexed": f"{loaded_sql} WHERE {sql.HAS_PAIR}",
        "folds": f"{loaded_sql} WHERE {sql.IS_COMPLETE_RATING} AND NOT {IS_TEST}",
        "test": f"{loaded_sql} WHERE {sql.IS_COMPLETE_RATING} AND {IS_TEST}",
    }
    rows = results[training.json_to_cross_validated_model].result().collect()
    assert {row.stage: (row.n_rows, row.n_users) for row in rows} == stage_sizes(
        small_dir, stages
    )
    assert {row.stage for row in rows if row.rmse} == {"folds", "test"}
