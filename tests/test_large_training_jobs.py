"""Tests for materialization and data movement in training jobs whose vectors are too large to broadcast."""

import pyarrow.parquet as pq

from shelfrank.operators import least_squares, updating
from shelfrank.operators.baselines import fit_biases
from shelfrank.operators.model import FactorModel
from shelfrank.operators.skew import BROADCAST_BYTES_SETTING
from shelfrank.queries import training
from shelfrank.sources.tables import small_table
from tests.support import (
    BOOK_FACTORS,
    RATINGS_DDL,
    USER_FACTORS,
    assert_rows_close,
    assert_vectors_close,
    make_synthetic_ratings,
    settings,
    collect_vectors,
)


def test_fit_from_stored_table_does_not_materialize_ratings(
    spark, tmp_path, monkeypatch
):
    rows = make_synthetic_ratings(6, 4)
    materialized_columns = []
    original_materialize = least_squares.materialize
    small_table(spark, [*rows, (None, 1, 3), (0, 1, None)], RATINGS_DDL).write.parquet(
        f"{tmp_path}/interactions.parquet"
    )

    def spy_materialize(df, **options):
        materialized_columns.extend(df.columns)
        return original_materialize(df, **options)

    monkeypatch.setattr(least_squares, "materialize", spy_materialize)
    assert sum(
        row.n_ratings
        for row in training.fit_rating_factors(spark, str(tmp_path)).collect()
    ) == 2 * len(rows)
    assert "pack" in materialized_columns and "stars" not in materialized_columns


def test_active_user_ranking_quality_is_unchanged_without_shuffling_vectors(
    spark, tmp_path, monkeypatch
):
    small_table(spark, make_synthetic_ratings(20, 30), RATINGS_DDL).write.parquet(
        f"{tmp_path}/interactions.parquet"
    )
    expected = training.active_user_ranking_quality(spark, str(tmp_path)).collect()
    monkeypatch.delattr(least_squares.SideSolver, "_by_bundle")
    with settings(spark, {BROADCAST_BYTES_SETTING: "8192"}):
        assert_rows_close(
            training.active_user_ranking_quality(spark, str(tmp_path)).collect(),
            expected,
        )


def test_refit_looks_up_affected_ids_only_once(spark, monkeypatch):
    ratings_df = small_table(
        spark, [(1, 1, 5), (1, 7, 3), (7, 1, 2), (7, 7, 4), (None, 1, 4)], RATINGS_DDL
    )
    factor_dfs = (
        small_table(spark, [(1, [1.0]), (7, [1.0])], schema)
        for schema in (USER_FACTORS, BOOK_FACTORS)
    )
    affected_ids = updating.AffectedIds(ratings_df.where("rating = 5"))
    flagged_df = affected_ids.marked(ratings_df)
    for name in ("lookup", "lookup_each"):
        monkeypatch.delattr(updating, name)
    refitted = updating.refit_affected_factors(
        FactorModel(*factor_dfs, 1), flagged_df, affected_ids, 0.1
    )
    book_factor = 7 / 2.2
    assert_vectors_close(collect_vectors(refitted.items), {1: [book_factor]})
    assert_vectors_close(
        collect_vectors(refitted.users),
        {1: [(5 * book_factor + 3) / (book_factor**2 + 1.2)]},
        1e-6,
    )


def test_large_bias_fit_does_not_broadcast_biases_or_routes(spark, monkeypatch):
    ratings_df = small_table(spark, make_synthetic_ratings(12, 8), RATINGS_DDL)
    expected = fit_biases(ratings_df, iterations=2).collect()
    monkeypatch.delattr(least_squares, "broadcast_value")
    monkeypatch.delattr(least_squares.SideSolver, "_routes")
    with settings(spark, {BROADCAST_BYTES_SETTING: "1024"}):
        assert_rows_close(fit_biases(ratings_df, iterations=2).collect(), expected)
