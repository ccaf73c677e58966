"""Tests for lookup joins against tables that are too large to broadcast."""

from shelfrank.operators import skew
from shelfrank.operators.merging import upsert_pairs
from shelfrank.operators.skew import BROADCAST_BYTES_SETTING, lookup_each
from tests.support import collect_multiset, get_query_plan, settings


def test_shuffle_join_avoids_sort_and_runs_before_broadcast_join(spark):
    facts_df = spark.range(200).selectExpr("id % 5 AS user_id", "id AS book_id")
    users_df = spark.range(4).selectExpr("id AS user_id", "id + 1 AS taste")
    books_df = spark.range(150).selectExpr("id AS book_id", "-id AS style")
    with settings(
        spark,
        {"spark.sql.autoBroadcastJoinThreshold": "1", BROADCAST_BYTES_SETTING: "2048"},
    ):
        result_df = lookup_each(
            facts_df, {"user_id": users_df, "book_id": books_df}, "left"
        )
        plan = get_query_plan(result_df)
        assert "Sort" not in plan and plan.index("BroadcastHashJoin") < plan.index(
            "ShuffledHashJoin"
        )
        expected = [
            (n % 5, n, n % 5 + 1 if n % 5 < 4 else None, -n if n < 150 else None)
            for n in range(200)
        ]
        assert collect_multiset(result_df) == dict.fromkeys(expected, 1)


def test_upsert_shuffles_only_candidate_rows(spark, monkeypatch):
    target_df = spark.range(4000).selectExpr(
        "nullif(id % 50, 7) AS user_id", "id DIV 100 AS book_id", "1 AS rating"
    )
    changes_df = spark.range(100).selectExpr(
        "id % 60 AS user_id", "id DIV 3 AS book_id", "5 AS rating"
    )
    changed_keys = {row[:2] for row in collect_multiset(changes_df)}
    expected = {
        row: n
        for row, n in collect_multiset(target_df).items()
        if row[:2] not in changed_keys
    } | collect_multiset(changes_df)
    join_input_counts = []
    original_facts_cls = skew.Facts
    monkeypatch.setattr(
        skew,
        "Facts",
        lambda df, *keys: join_input_counts.append(df.count())
        or original_facts_cls(df, *keys),
    )
    with settings(
        spark,
        {"spark.sql.autoBroadcastJoinThreshold": "1", BROADCAST_BYTES_SETTING: "2048"},
    ):
        assert collect_multiset(upsert_pairs(target_df, changes_df)) == expected
    assert 0 < sum(join_input_counts) < 600
