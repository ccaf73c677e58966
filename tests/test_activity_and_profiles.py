"""Tests for activity filters, unordered indexes, and exact and approximate profiling reports."""

import random
from collections import Counter

import pytest

from shelfrank.operators import activity, sketches
from shelfrank.operators.indexing import build_key_dictionary
from shelfrank.queries import indexes
from shelfrank.queries import profiling as reports
from shelfrank.schema import INT32_MAX
from shelfrank.sources.tables import small_table
from tests.support import RATINGS_DDL, collect_multiset, connect_duckdb


def reference_k_core(rows, user_threshold, book_threshold):
    rows = [row for row in rows if None not in row[:2]]
    while True:
        user_counts, book_counts = Counter(row[0] for row in rows), Counter(
            row[1] for row in rows
        )
        retained = [
            row
            for row in rows
            if user_counts[row[0]] >= user_threshold
            and book_counts[row[1]] >= book_threshold
        ]
        if len(retained) == len(rows):
            return Counter(rows)
        rows = retained


def exact_activity_counts(data_dir, side):
    sql = f"SELECT {side}_id, count(*) FROM interactions WHERE {side}_id IS NOT NULL GROUP BY 1"
    return dict(connect_duckdb(data_dir).sql(sql).fetchall())


@pytest.fixture(params=["small_dir", "awkward_dir"])
def sketched_dir(request):
    return request.getfixturevalue(request.param)


def test_threshold_counts_rows_and_ignores_null_users(spark):
    ratings_df = small_table(
        spark,
        [(user, None, None) for user in (1, 2, 2, 3, 3, 3, None, None, None)],
        RATINGS_DDL,
    )
    assert dict(activity.find_active_users(ratings_df, 2).collect()) == {2: 2, 3: 3}
    assert dict(activity.find_active_users(ratings_df, 2, strict=True).collect()) == {
        3: 3
    }


def test_percentages_round_half_up(spark):
    user_counts_df = small_table(
        spark, [(1, 201), (2, 19_799)], "user_id long, n_rows long"
    )
    assert activity.attrition(user_counts_df, [500]).first().pct_rows_removed == 1.01


def test_k_core_handles_cascading_removals(spark):
    core = [(100, 100, 5), (100, 100, 5)]
    chain = [
        (100, 0, None),
        *((n, n + step, 3) for n in range(3) for step in (0, 1)),
        (None, 3, 1),
    ]
    assert collect_multiset(
        activity.filter_k_core(small_table(spark, core + chain, RATINGS_DDL), 2, 2)
    ) == Counter(core)


@pytest.mark.parametrize("thresholds", [(5, 4), (1, 6), (500, 500)])
def test_k_core_matches_iterative_filtering(spark, either_plan, thresholds):
    rng = random.Random(3)
    rows = [
        (rng.choice([0, rng.randrange(25)]), rng.randrange(50), 1) for _ in range(260)
    ]
    assert collect_multiset(
        activity.filter_k_core(small_table(spark, rows, RATINGS_DDL), *thresholds)
    ) == reference_k_core(rows, *thresholds)


def test_k_core_iterations_read_only_remaining_pairs_and_release_scratch_tables(
    spark, monkeypatch, scratch_tables
):
    chain = [(n, n + step, 3) for n in range(6) for step in (0, 1)]
    iteration_stats = []
    original_lookup = activity.lookup

    def spy_lookup(pairs_df, *args):
        iteration_stats.append((pairs_df.count(), scratch_tables()))
        return original_lookup(pairs_df, *args)

    monkeypatch.setattr(activity, "lookup", spy_lookup)
    assert activity.filter_k_core(
        small_table(spark, chain, RATINGS_DDL), 2, 2
    ).isEmpty()
    assert iteration_stats == [(n_pairs, 2) for n_pairs in (12, 10, 8, 6, 4, 2)]


def test_k_core_query_matches_reference_on_full_tables(spark, any_dir):
    rows = connect_duckdb(any_dir).sql("FROM interactions").fetchall()
    assert collect_multiset(
        reports.dense_core_filter(spark, any_dir)
    ) == reference_k_core(rows, 20, 20)


@pytest.mark.parametrize(
    ("query", "key", "kept"),
    [
        (indexes.dense_user_index, 0, "user_id IS NOT NULL"),
        (indexes.book_index_keeping_nulls, 1, "true"),
    ],
)
def test_unordered_index_is_dense_bijection(
    spark, either_plan, any_dir, query, key, kept
):
    rows = query(spark, any_dir).collect()
    expected = (
        connect_duckdb(any_dir).sql(f"FROM genre_interactions WHERE {kept}").fetchall()
    )
    assert Counter(row[:5] for row in rows) == Counter(expected)
    assert all((row[key] is None) == (row[5] is None) for row in rows)
    entries = {(row[key], row[5]) for row in rows if row[key] is not None}
    assert sorted(index for _, index in entries) == list(
        range(1, len(dict(entries)) + 1)
    )


def test_row_index_has_no_gaps(spark, any_dir):
    rows = indexes.number_rows(spark, any_dir).collect()
    assert Counter(row[:5] for row in rows) == Counter(
        connect_duckdb(any_dir).sql("FROM interactions").fetchall()
    )
    assert sorted(row.row_index for row in rows) == list(range(len(rows)))


def test_index_raises_on_int32_overflow(spark):
    with pytest.raises(Exception, match="too many distinct values"):
        build_key_dictionary(spark.range(2), "id", start=INT32_MAX).collect()


def test_approx_distinct_counts_are_within_five_percent(spark, sketched_dir):
    pair_queries = {
        name: f"SELECT user_id, book_id FROM {name}"
        for name in ("interactions", "interaction_changes")
    }
    pair_queries["both"] = " UNION ALL ".join(pair_queries.values())
    estimates = {
        row[0]: row[1:]
        for row in reports.approx_matrix_size(spark, sketched_dir).collect()
    }
    assert estimates.keys() == pair_queries.keys()
    for name, subquery in pair_queries.items():
        count_exprs = "count(*), count(DISTINCT user_id), count(DISTINCT book_id), count(DISTINCT user_id || ':' || book_id)"
        n_rows, *distinct_counts = (
            connect_duckdb(sketched_dir)
            .sql(f"SELECT {count_exprs} FROM ({subquery})")
            .fetchall()[0]
        )
        assert estimates[name] == (
            n_rows,
            *(pytest.approx(count, rel=0.05) for count in distinct_counts),
        )


def test_approx_quantiles_are_within_rank_error(spark, sketched_dir):
    rows = reports.approx_activity_quantiles(spark, sketched_dir).collect()
    assert len(rows) == 12
    for row in rows:
        values = sorted(exact_activity_counts(sketched_dir, row.side).values())
        target_rank, tolerance = len(values) * row.pct / 100, 0.005 * len(values) + 1
        assert row.n_ids == len(values)
        assert row.activity in {
            value
            for rank, value in enumerate(values, 1)
            if abs(rank - target_rank) <= tolerance
        }


def test_heavy_hitters_include_all_frequent_keys_and_no_rare_keys(spark, sketched_dir):
    estimates = {
        row[:2]: row.n_rows
        for row in reports.approx_heavy_keys(spark, sketched_dir).collect()
    }
    counts = {
        (side, key): n
        for side in ("user", "book")
        for key, n in exact_activity_counts(sketched_dir, side).items()
    }
    (n_rows,) = (
        connect_duckdb(sketched_dir)
        .sql("SELECT count(*) FROM interactions")
        .fetchall()[0]
    )
    assert {key for key, n in counts.items() if n >= 0.002 * n_rows} <= estimates.keys()
    assert all(
        counts[key] >= 0.001 * n_rows >= abs(n - counts[key])
        for key, n in estimates.items()
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    user_id_expr = "CASE WHEN id % 500 = 0 THEN -1 WHEN id % 1100 = 1 THEN -2 ELSE id END AS user_id"
    df = spark.range(0, 400_000, numPartitions=5).selectExpr(
        user_id_expr, "CAST(NULL AS long) AS book_id"
    )
    assert sketches.find_heavy_hitters(df).collect() == [
        ("user", -1, pytest.approx(800, abs=200))
    ]
