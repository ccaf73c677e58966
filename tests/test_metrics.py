"""Tests for ranking and error metrics against hand-checked values and Spark ML evaluators."""

import random

import numpy as np
import pytest
from pyspark.ml.evaluation import RankingEvaluator, RegressionEvaluator
from shelfrank.operators.errors import top_k_errors
from shelfrank.operators.ranking import (
    predicted_and_actual_lists,
    bootstrap_precision_interval,
    ranking_metrics,
)
from shelfrank.operators.topk import top_k_with_ties
from shelfrank.queries import evaluation
from shelfrank.sources.tables import small_table
from tests.support import SCORED_DDL, connect_duckdb, get_query_plan

TRIALS_SCHEMA = "run_id long, config_no int, als_rank int, reg_param double, fold_no int, score double"

# User 1 has no ties, user 2 ties at the top-k cutoff, user 3 has fewer than k books, and user 4's top ratings all tie.
WORKED_EXAMPLE = [
    *[(1, 10, 5, 4.5), (1, 11, 3, 4.0), (1, 12, 4, 3.0), (1, 13, 0, 1.0)],
    *[(2, 10, 2, 3.5), (2, 11, 4, 3.0), (2, 12, 4, 3.0), (2, 13, 4, 0.5)],
    (3, 10, 0, 2.0),
    *[(4, 10, 5, 1.0), (4, 11, 5, 2.0), (4, 12, 5, 3.0), (4, 13, 1, 4.0)],
]
INVALID_PREDICTIONS = [
    (None, 1, 5, 1.0),
    (1, None, 5, 9.0),
    (1, 1, None, 9.0),
    (1, 2, 5, None),
    (1, 3, 5, float("nan")),
]


def test_ties_break_by_lowest_book_id_when_keep_ties_is_false(spark):
    scored_df = small_table(spark, WORKED_EXAMPLE, SCORED_DDL)
    assert ranking_metrics(scored_df, 2, keep_ties=False).first()[2:] == pytest.approx(
        [0.375, 0.4375, 0.5]
    )
    errors = top_k_errors(scored_df, 2, keep_ties=False).first()
    assert errors[1:] == pytest.approx([7, 1.752549, 1.571429, 0.059375], abs=1e-6)


def test_metrics_match_spark_evaluators(spark):
    rng = random.Random(1)
    rows = [
        (user, book, rng.randrange(6), rng.randrange(12) / 2)
        for user in range(40)
        for book in rng.sample(range(50), rng.randint(1, 20))
    ]
    scored_df = small_table(spark, rows, SCORED_DDL)
    rankings_df = predicted_and_actual_lists(scored_df, 5).selectExpr(
        "CAST(predicted_books AS array<double>) AS prediction",
        "CAST(actual_books AS array<double>) AS label",
    )
    metric_names = ("precisionAtK", "meanAveragePrecisionAtK", "ndcgAtK")
    expected = [
        RankingEvaluator(metricName=name, k=5).evaluate(rankings_df)
        for name in metric_names
    ]
    assert ranking_metrics(scored_df, 5).first()[2:] == pytest.approx(expected)

    top_k_df = top_k_with_ties(scored_df, ["user_id"], "prediction", 5)
    expected = [
        RegressionEvaluator(labelCol="rating", metricName=name).evaluate(top_k_df)
        for name in ("rmse", "mae", "r2")
    ]
    assert top_k_errors(scored_df, 5).first()[2:] == pytest.approx(expected)


def test_metrics_use_no_python_udfs(spark):
    scored_df = small_table(spark, WORKED_EXAMPLE, SCORED_DDL)
    for metrics_df in (ranking_metrics(scored_df), top_k_errors(scored_df)):
        plan = get_query_plan(metrics_df)
        assert "Python" not in plan and "Arrow" not in plan


def test_confidence_interval_half_width_is_about_two_standard_errors(spark, small_dir):
    sql = f"""SELECT model_path, count(*), avg(precision_at_k), stddev(precision_at_k) / sqrt(count(*))
                    FROM ({evaluation.RANKING_METRICS_PER_USER_SQL}) GROUP BY 1 ORDER BY 1"""
    rows = sorted(evaluation.precision_confidence_interval(spark, small_dir).collect())
    for row, (model, n_users, mean, std_error) in zip(
        rows, connect_duckdb(small_dir).sql(sql).fetchall(), strict=True
    ):
        assert row[:3] == (model, n_users, pytest.approx(mean))
        assert np.array(
            [mean - row.ci_low, row.ci_high - mean]
        ) / std_error == pytest.approx(2, abs=0.5)


def test_confidence_interval_is_deterministic_and_zero_width_for_constant_precision(
    spark,
):
    rows = [("mixed", n % 11 / 10) for n in range(90)] + [("alike", 1.0)] * 3
    per_user_df = small_table(spark, rows, "model string, precision_at_k double")
    intervals = sorted(bootstrap_precision_interval(per_user_df, ["model"]).collect())
    assert intervals == sorted(
        bootstrap_precision_interval(per_user_df.repartition(5), ["model"]).collect()
    )
    assert intervals[0] == ("alike", 3, 1, 1, 1)
