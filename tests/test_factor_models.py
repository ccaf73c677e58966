"""Tests for fitting, solving and saving factor models against brute-force least squares."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from shelfrank.functions.regression import fit_nonnegative
from shelfrank.operators.least_squares import SideSolver, pair_sums
from shelfrank.operators.model import FactorModel
from shelfrank.operators.updating import continue_training
from shelfrank.queries import serving, training
from shelfrank.sources.tables import small_table
from tests.support import (
    BOOK_FACTORS,
    LARGE_CLUSTER_CONF,
    RATINGS_DDL,
    USER_FACTORS,
    assert_vectors_close,
    collect_multiset,
    swap_user_and_book,
    connect_duckdb,
    ridge_loss,
    make_synthetic_ratings,
    settings,
    solve_reference_factors,
    store,
    collect_vectors,
)

INCOMPLETE_RATINGS = [(None, 1, 5), (1, None, 5), (999, 999, None)]


def assert_optimal(features, fixed_factors, ratings, reg_param, tolerance):
    """Assert that ``features`` satisfies the KKT optimality conditions for non-negative ridge regression."""
    gradient = (
        fixed_factors.T @ (fixed_factors @ features - ratings) / len(ratings)
        + reg_param * features
    )
    assert features.min() >= 0
    assert np.abs(np.minimum(features, gradient)).max() < tolerance


@hypothesis_settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.integers(1, 40),
    st.integers(1, 60),
    st.sampled_from([1e-6, 0.001, 0.1, 10]),
    st.integers(0, 999),
)
def test_solver_reaches_nonnegative_optimum(rank, n_ratings, reg_param, seed):
    rng = np.random.default_rng(seed)
    fixed_factors = rng.choice([0, 0, 0.5, 1, 2], (4, n_ratings, rank))
    ratings = rng.integers(-1, 6, (4, n_ratings))
    augmented = np.dstack([fixed_factors, ratings])
    solutions, errors = fit_nonnegative(
        augmented.transpose(0, 2, 1) @ augmented, np.full(4, reg_param * n_ratings)
    )
    for features, error, *data in zip(solutions, errors, fixed_factors, ratings):
        assert_optimal(features, *data, reg_param, 1e-7)
        assert error == pytest.approx(ridge_loss(features, *data, 0), abs=1e-7)


@pytest.mark.parametrize("partners_per_shard", [1000, 4])
def test_side_solver_matches_reference_with_and_without_sharding(
    spark, either_plan, partners_per_shard
):
    rows = (
        make_synthetic_ratings(12, 20)
        + [(0, 0, 5)] * 50
        + [(50, 1, 0), (51, 1, -1), (52, 19, 5)]
        + INCOMPLETE_RATINGS
    )
    books_df = small_table(
        spark,
        [(book, [book % 3, book % 5 / 4, 0.5]) for book in range(18)],
        BOOK_FACTORS,
    )
    solver = SideSolver(
        pair_sums(small_table(spark, rows, RATINGS_DDL)),
        "user_id",
        "book_id",
        3,
        partners_per_shard,
    )
    assert_vectors_close(
        collect_vectors(solver.solve(books_df, 0.1)),
        solve_reference_factors(rows, collect_vectors(books_df)),
    )


def test_warm_start_training_matches_brute_force_als(spark):
    rows = make_synthetic_ratings(10, 8) + [(0, 0, 1), (0, 0, 1)]
    saved_users_df = small_table(
        spark,
        [(0, [1.0, 0.0]), (1, [0.25, 2.0]), (2, [0.0, 0.0]), (77, [1.0, 1.0])],
        USER_FACTORS,
    )
    model, history_df = continue_training(
        small_table(spark, rows + INCOMPLETE_RATINGS, RATINGS_DDL),
        saved_users_df,
        2,
        iterations=2,
    )

    initial_factors = collect_vectors(saved_users_df)
    users, expected = {
        user: initial_factors.get(user, np.full(2, 0.1)) for user, _, _ in rows
    }, []
    for iteration in (1, 2):
        books = solve_reference_factors(swap_user_and_book(rows), users)
        users = solve_reference_factors(rows, books)
        squared_error = sum(
            (rating - users[user] @ books[book]) ** 2 for user, book, rating in rows
        )
        penalty = 0.1 * sum(
            users[user] @ users[user] + books[book] @ books[book]
            for user, book, _ in rows
        )
        expected.append(
            pytest.approx(
                (
                    iteration,
                    squared_error + penalty,
                    (squared_error / len(rows)) ** 0.5,
                ),
                rel=1e-9,
            )
        )
    assert sorted(map(tuple, history_df.collect())) == expected
    assert_vectors_close(collect_vectors(model.users), users)
    assert_vectors_close(collect_vectors(model.items), books)


@pytest.mark.parametrize("rank", [2, 40])
def test_scoring_drops_or_keeps_cold_start_rows(spark, rank):
    users_df = small_table(spark, [(1, [2.0] * rank)], USER_FACTORS)
    model = FactorModel.from_tables(
        users_df, small_table(spark, [(1, [1.5] * rank)], BOOK_FACTORS)
    )
    ratings_df = small_table(
        spark, [(1, 1, None), (1, 2, 5), (2, 1, 5), (None, 1, 5)], RATINGS_DDL
    )
    assert model.score(ratings_df).collect() == [(1, 1, None, 3 * rank)]
    assert collect_multiset(
        model.score(ratings_df, keep_cold=True).select("prediction")
    ) == {(3 * rank,): 1, (None,): 3}


def test_factors_fitted_on_sample_data_are_optimal_with_low_rmse(spark, tiny_dir):
    factors = (
        training.fit_rating_factors(spark, tiny_dir)
        .toArrow()
        .to_pandas()
        .set_index(["side", "id"])
    )
    ratings = (
        connect_duckdb(tiny_dir)
        .sql("SELECT user_id, book_id, rating FROM interactions")
        .df()
        .dropna()
    )
    assert (
        factors.n_ratings["user"].to_dict() == ratings.user_id.value_counts().to_dict()
    )
    assert (
        factors.n_ratings["book"].to_dict() == ratings.book_id.value_counts().to_dict()
    )
    squared_error = 0
    for user, rows in ratings.groupby("user_id"):
        data = np.stack(factors.features["book"][rows.book_id]).astype(
            float
        ), rows.rating.to_numpy(float)
        assert_optimal(factors.features["user"][user], *data, 0.1, 1e-4)
        squared_error += ridge_loss(factors.features["user"][user], *data, 0)
    assert (squared_error / len(ratings)) ** 0.5 < 0.75 * ratings.rating.std()


@pytest.mark.parametrize(
    ("query", "side", "other"),
    [
        (serving.fold_in_new_users, "user", "book"),
        (serving.fold_in_new_books, "book", "user"),
    ],
)
def test_fold_in_factors_from_change_feed_are_optimal(
    spark, any_dir, query, side, other
):
    sql = f"""SELECT {side}_id, list(features), list(rating)
                    FROM (SELECT DISTINCT * FROM interaction_changes)
                    ANTI JOIN {side}_factors USING ({side}_id) JOIN {other}_factors USING ({other}_id)
                    WHERE {side}_id IS NOT NULL AND rating IS NOT NULL GROUP BY 1"""
    cold_start_rows = connect_duckdb(any_dir).sql(sql).fetchall()
    data_by_id = {
        key: (np.array(fixed_factors), np.array(ratings))
        for key, fixed_factors, ratings in cold_start_rows
    }
    rows = query(spark, any_dir).collect()
    assert rows and sorted(row[f"{side}_id"] for row in rows) == sorted(data_by_id)
    for key, n_ratings, features, loss in rows:
        assert_optimal(np.array(features), *data_by_id[key], 0.1, 1e-9)
        assert (n_ratings, loss) == (
            len(data_by_id[key][1]),
            pytest.approx(ridge_loss(np.array(features), *data_by_id[key], 0.1)),
        )


def test_refreshing_saved_model_lowers_objective(spark, tiny_dir):
    objectives = [
        row.objective
        for row in sorted(serving.refresh_saved_model(spark, tiny_dir).collect())
    ]
    assert len(objectives) == 5 and np.all(np.diff(objectives) < 0)
