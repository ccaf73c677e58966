"""Tests that lookups, row numbering and top-k return correct results and distribute hot keys across tasks."""

from collections import Counter

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from shelfrank.operators import skew
from shelfrank.operators.indexing import add_indexes
from shelfrank.operators.model import FactorModel
from shelfrank.operators.numbering import number_rows, number_rows_within_group
from shelfrank.operators.skew import (
    BROADCAST_BYTES_SETTING,
    Facts,
    fits_broadcast,
    lookup,
)
from shelfrank.operators.topk import first_k, top_k_with_ties
from shelfrank.sources.tables import small_table
from tests.support import LARGE_CLUSTER_CONF, collect_multiset, get_query_plan, settings

SKEWED_ROWS = (
    [(1, 7)] * 80
    + [(None, 1)] * 40
    + [(key, key % 3) for key in range(2, 40)]
    + [(-1, 0)] * 35
)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_matches_standard_join(spark, either_plan, how):
    facts_df = small_table(spark, SKEWED_ROWS, "key long, value int")
    lookup_df = small_table(
        spark, [(key, f"name {key}") for key in (1, 2, 3, 99)], "key int, name string"
    )
    assert collect_multiset(
        lookup(facts_df, lookup_df, "key", how)
    ) == collect_multiset(facts_df.join(lookup_df, "key", how))


def test_lookup_rejects_join_types_incompatible_with_salting(spark):
    with pytest.raises(ValueError, match="join type"):
        lookup(spark.range(1), spark.range(1), "id", "full")


@pytest.mark.parametrize(
    ("value", "partitions"),
    [("0", 32), ("id", 1)],
    ids=["exact copies", "one input file"],
)
def test_lookup_distributes_hot_key_across_partitions(spark, value, partitions):
    facts_df = spark.range(0, 6400, numPartitions=partitions).selectExpr(
        f"{value} AS value", "1L AS id"
    )
    with settings(spark, LARGE_CLUSTER_CONF):
        joined_df = lookup(facts_df, spark.range(10), "id")
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 6400
    assert max(partition_sizes) <= 6400 / 2


def test_split_hot_handles_thousands_of_hot_keys(spark):
    facts_df = spark.range(1500 * 40 + 100).selectExpr(
        "if(id < 100, -id - 1, id % 1500) AS key"
    )
    with settings(
        spark, {skew.HOT_KEY_ROWS_SETTING: "30", "spark.sql.shuffle.partitions": "64"}
    ):
        non_skewed_df, skewed_df = Facts(facts_df, "key").split_hot("key")
        assert (non_skewed_df.count(), skewed_df.distinct().count()) == (100, 1500)


@pytest.mark.parametrize("job", ["score", "index"])
def test_user_and_book_hot_keys_are_detected_in_one_pass_without_joins(
    spark, monkeypatch, job
):
    df = spark.range(600).selectExpr(
        "if(id % 3 = 0, 0, id) AS user_id", "if(id % 3 = 1, 0, id) AS book_id"
    )
    users_df, books_df = (
        spark.range(600).selectExpr(f"id AS {key}", "array(1F) AS features")
        for key in df.columns
    )
    sample_plans, materialize = [], skew.materialize
    monkeypatch.setattr(
        skew,
        "materialize",
        lambda sample_df: sample_plans.append(get_query_plan(sample_df))
        or materialize(sample_df),
    )
    with settings(spark, LARGE_CLUSTER_CONF):
        result_df = (
            FactorModel(users_df, books_df, 1).score(df)
            if job == "score"
            else add_indexes(df, df.columns)
        )
        assert (
            result_df.count() == 600
            and get_query_plan(result_df).count("SortMergeJoin") == 2
        )
    assert len(sample_plans) == 1 and "Join" not in sample_plans[0]


def test_broadcast_check_measures_bytes_not_rows(spark):
    with settings(
        spark,
        {"spark.sql.autoBroadcastJoinThreshold": "1", BROADCAST_BYTES_SETTING: "2048"},
    ):
        assert fits_broadcast(small_table(spark, [("x",)] * 10, "id string"))
        assert not fits_broadcast(small_table(spark, [("x" * 1000,)] * 10, "id string"))
        assert not fits_broadcast(
            small_table(spark, [([0.0] * 150,)] * 10, "features array<float>")
        )


def test_rows_are_numbered_in_order_across_partitions(spark, either_plan):
    df = spark.range(0, 500, numPartitions=7).selectExpr("id * 37 % 500 AS value")
    numbered_df = number_rows(df, "n", [desc("value")], start=10)
    assert collect_multiset(numbered_df) == Counter(
        (499 - n, 10 + n) for n in range(500)
    )


@pytest.mark.parametrize("order_by", [[], ["key", "value"]])
def test_duplicate_rows_get_unique_row_numbers(spark, either_plan, order_by):
    numbered_rows = number_rows(
        small_table(spark, SKEWED_ROWS, "key long, value int"), "n", order_by
    ).collect()
    assert sorted(row.n for row in numbered_rows) == list(range(len(SKEWED_ROWS)))
    assert Counter(row[:2] for row in numbered_rows) == Counter(SKEWED_ROWS)


def test_numbering_an_empty_table(spark):
    assert number_rows(spark.range(0), "n", ["id"]).collect() == []


def test_numbering_within_skewed_and_non_skewed_groups(spark, either_plan):
    rows = SKEWED_ROWS + [(1, value) for value in range(20)]
    numbered_df = number_rows_within_group(
        small_table(spark, rows, "key long, value int"), "n", "key", ["value"]
    )
    expected = [
        (key, value, n)
        for key in {key for key, _ in rows} - {None}
        for n, value in enumerate(
            sorted(value for row_key, value in rows if row_key == key), 1
        )
    ]
    assert collect_multiset(numbered_df) == Counter(expected)


def test_top_k_keeps_all_ties_at_cutoff(spark, either_plan):
    rows = [
        (1, 9),
        *[(1, 5)] * 60,
        (1, 4),
        (1, None),
        (2, 3),
        (2, 3),
        (2, 1),
        (None, 8),
    ]
    top_k_df = top_k_with_ties(
        small_table(spark, rows, "key int, score int"), ["key"], "score", 2
    )
    assert collect_multiset(top_k_df) == {(1, 9, 1): 1, (1, 5, 2): 60, (2, 3, 1): 2}


def test_first_k_applies_group_limit_before_shuffle(spark):
    df = spark.range(0, 100, numPartitions=4).selectExpr("id % 2 AS key", "id")
    assert "row_number(), 3, Partial" in get_query_plan(first_k(df, ["key"], ["id"], 3))


def test_first_k_above_window_group_limit_threshold(spark):
    df = spark.range(0, 9000, numPartitions=4).selectExpr("id % 2 AS key", "id")
    assert collect_multiset(first_k(df, ["key"], ["id"], 1001)) == Counter(
        (n % 2, n, n // 2 + 1) for n in range(2002)
    )
