"""Tests that random draws, sampling, splitting and row shuffling are deterministic, complete and efficient."""

import hashlib
from collections import Counter

import pytest

from shelfrank import Roles
from shelfrank.functions.draws import draw_uniform
from shelfrank.operators.sampling import sample_users, shuffle_rows
from shelfrank.operators.splitting import (
    TEST_FOLD,
    HoldOut,
    KFold,
    split_alternating_rows,
    assign_groups,
    is_training_row,
    is_evaluation_row,
)
from shelfrank.plans import subsets
from shelfrank.queries.splits import seeded_shuffle
from shelfrank.sources.tables import small_table
from tests.support import (
    INTERACTIONS_DDL,
    RATINGS_DDL,
    collect_multiset,
    get_query_plan,
    store,
)


def uniform(text):
    return int(hashlib.md5(text.encode()).hexdigest()[:8], 16) / 2**32


@pytest.fixture(scope="module")
def ratings(spark):
    return spark.range(3000).selectExpr(
        "id % 300 AS user_id", "id DIV 600 AS book_id", "int(id % 6) AS rating"
    )


def test_draw_uniform_matches_md5_of_seed_purpose_and_keys(spark):
    keys = [("Zoë", 1), ("📚", None), ("", -(2**40))]
    draws_df = small_table(spark, keys, "a string, b long").select(
        draw_uniform("holdout", "a", "b", seed=9).value
    )
    hash_inputs = ["9:holdout:Zoë:1", "9:holdout:📚:", f"9:holdout::{-2**40}"]
    assert [row[0] for row in draws_df.collect()] == list(map(uniform, hash_inputs))


def test_hash_threshold_comparison_is_exact_at_boundary(spark):
    value = uniform("123:split:0")
    thresholds = [0, value, value + 2**-40, 1]
    actual = (
        spark.range(1)
        .select(
            *(draw_uniform("split", "id").below(threshold) for threshold in thresholds)
        )
        .first()
    )
    assert list(actual) == [False, False, True, True]


def test_samples_are_nested_and_keep_all_rows_per_user(ratings):
    small, large = (
        collect_multiset(sample_users(ratings, fraction).select("user_id"))
        for fraction in (0.1, 0.5)
    )
    assert set(large.values()) == {10}
    assert set() < set(small) < set(large)


def test_weights_are_normalized(ratings):
    assigned_df = assign_groups(ratings, {"a": 3, "b": 1, "c": 1})
    assert collect_multiset(assigned_df) == collect_multiset(
        assign_groups(ratings.repartition(5), {"a": 0.6, "b": 0.2, "c": 0.2})
    )
    assert 150 < assigned_df.where("user_group = 'a'").count() < 210


@pytest.mark.parametrize(
    "call",
    [
        lambda df: sample_users(df, 25),
        lambda df: assign_groups(df, {"a": 1, "b": 0}),
        lambda df: assign_groups(df, {}),
        lambda df: HoldOut([0.8, 0.2]),
        lambda df: KFold(1),
    ],
)
def test_invalid_arguments_are_rejected(ratings, call):
    with pytest.raises(ValueError):
        call(ratings)


@pytest.mark.parametrize("scheme", [HoldOut(), KFold(3)])
def test_fold_splits_are_disjoint_and_cover_all_rows(ratings, scheme):
    labeled_df = ratings.select("*", scheme.held_for())
    test = collect_multiset(labeled_df.where(is_evaluation_row(TEST_FOLD)))
    refit = collect_multiset(labeled_df.where(is_training_row(TEST_FOLD)))
    assert test + refit == collect_multiset(labeled_df)
    for fold in range(scheme.folds):
        train, val = collect_multiset(
            labeled_df.where(is_training_row(fold))
        ), collect_multiset(labeled_df.where(is_evaluation_row(fold)))
        assert val and train + val == refit
        assert not {row[:2] for row in train} & {row[:2] for row in val + test}
        assert not {row[0] for row in val} & {row[0] for row in test}


def test_sampling_and_labeling_do_not_shuffle(ratings):
    for df in (sample_users(ratings), HoldOut().label(ratings), KFold().label(ratings)):
        assert "Exchange" not in get_query_plan(df)


def test_holdout_supports_custom_column_names(ratings):
    renamed_df = HoldOut().label(
        ratings.toDF("viewer", "film", "stars"), Roles("viewer", "film", "stars")
    )
    assert collect_multiset(renamed_df) == collect_multiset(HoldOut().label(ratings))


def test_shuffled_alternating_split_produces_equal_halves(ratings):
    split_df = split_alternating_rows(ratings, shuffle=True)
    assert set(collect_multiset(split_df.select("user_id", "half")).values()) == {5}
    assert collect_multiset(split_df) != collect_multiset(
        split_alternating_rows(ratings)
    )


def test_shuffle_depends_on_rows_and_seed_only(spark):
    rows = (
        [(1, 1, 5)] * 20
        + [(None, 1, 2), (1, None, 2), (None, None, None)]
        + [(n, n, 0) for n in range(40)]
    )
    shuffled = collect_multiset(shuffle_rows(small_table(spark, rows, RATINGS_DDL)))
    assert Counter(row[:3] for row in shuffled) == Counter(rows)
    assert sorted(row[3] for row in shuffled) == list(range(1, len(rows) + 1))
    assert (
        collect_multiset(
            shuffle_rows(small_table(spark, rows[::-1], RATINGS_DDL).repartition(3))
        )
        == shuffled
    )
    assert (
        collect_multiset(shuffle_rows(small_table(spark, rows, RATINGS_DDL), seed=1))
        != shuffled
    )


def test_shuffle_distributes_duplicate_rows_evenly(spark):
    shuffled_df = shuffle_rows(
        spark.range(300_001).selectExpr("greatest(id, 200000) AS value")
    )
    duplicate_stats = (
        shuffled_df.where("value = 200000")
        .selectExpr("count(*)", "min(place)", "avg(place)", "max(place)")
        .first()
    )
    count, min_position, avg_position, max_position = duplicate_stats
    assert count == 200_001 and min_position <= 21 and max_position >= 299_981
    assert avg_position == pytest.approx(150_000, rel=0.01)


def test_shuffle_order_is_uncorrelated_with_input_columns(spark, small_dir):
    shuffled = seeded_shuffle(spark, small_dir).toArrow().to_pandas()
    assert sorted(shuffled.place) == list(range(1, len(shuffled) + 1))
    assert shuffled.corr("spearman").place.drop("place").abs().max() < 0.05


def test_subset_reports_removed_and_retained_users(spark, tmp_path):
    rows = [(user, 1, 1, 5, 0) for user in (1, 2, 2, 3, 3, 3, None, None)]
    source = store(spark, tmp_path / "in", rows, INTERACTIONS_DDL)
    target = str(tmp_path / "out")
    subsets.build_subset(spark, source, target, threshold=1, fraction=1)
    report = subsets.build_subset(
        spark, source, target, threshold=2, fraction=1
    ).first()
    assert (report.pct_users_removed, report.users_kept, report.rows_kept) == (
        33.33,
        2,
        5,
    )
    assert collect_multiset(spark.read.parquet(target)) == Counter(rows[1:6])


def test_subset_and_split_partitions_can_be_read_independently(spark, tmp_path):
    rows = [(user, book, 1, 5, 0) for user in range(60) for book in range(4)]
    source = store(spark, tmp_path / "in", rows, INTERACTIONS_DDL)
    sizes = subsets.build_nested_subsets(
        spark, source, str(tmp_path / "nested"), 1, [0, 50, 100]
    ).collect()
    half_sample, full_sample = (
        collect_multiset(spark.read.parquet(f"{tmp_path}/nested/sample_pct={pct}"))
        for pct in (50, 100)
    )
    assert Counter() < half_sample < full_sample == Counter(rows)
    assert sorted(row.n_rows for row in sizes) == [0, half_sample.total(), 240]

    subsets.store_split(spark, source, str(tmp_path / "sets"))
    splits = [
        collect_multiset(spark.read.parquet(f"{tmp_path}/sets/split={name}"))
        for name in ("train", "val", "test")
    ]
    assert sum(splits, Counter()) == Counter(rows)
