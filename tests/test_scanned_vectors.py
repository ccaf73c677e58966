"""Tests for fitting when the factor table is too large to broadcast but small enough for each task to scan."""

import pytest

from shelfrank.operators import least_squares
from shelfrank.operators.least_squares import Problem, SideSolver, rating_terms
from shelfrank.operators.skew import BROADCAST_BYTES_SETTING
from shelfrank.sources.tables import small_table
from tests.support import (
    assert_vectors_close,
    get_query_plan,
    make_synthetic_ratings,
    settings,
    solve_reference_factors,
    collect_vectors,
)

LOW_BROADCAST_LIMIT_CONF = {BROADCAST_BYTES_SETTING: "1024"}


def test_scan_uses_all_cores_and_is_disabled_when_vectors_exceed_task_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(least_squares, "_MOST_PAIRS_PER_BLOCK", 150)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)
    rows = [
        (user, f"book {book}", rating)
        for user, book, rating in make_synthetic_ratings()
    ]
    book_factors = [(f"book {book}", [book % 3, 0.5]) for book in range(2, 45)]
    books_df = small_table(spark, book_factors, "book_id string, features array<float>")
    ratings_df = small_table(spark, rows, "user_id long, book_id string, rating int")
    solver = SideSolver(rating_terms(ratings_df), "user_id", "book_id", 2)

    def check_plan_and_collect(factors_df):
        assert (
            "Exchange" not in get_query_plan(factors_df)
            and factors_df.rdd.getNumPartitions() == 4
        )
        return collect_vectors(factors_df)

    with settings(spark, LOW_BROADCAST_LIMIT_CONF):
        assert_vectors_close(
            solver.solve_all(books_df, [Problem(2, 0.1)], check_plan_and_collect),
            solve_reference_factors(rows, collect_vectors(books_df)),
        )
    monkeypatch.setattr(least_squares, "_MOST_VALUES_PER_BUNDLE", 50)
    assert not solver.can_scan(len(book_factors), 2)
