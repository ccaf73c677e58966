"""Test the text quality metrics and the rule cascade."""

import pytest
from pyspark.sql.functions import col, raise_error, repeat, sha2

from shelfrank.llm import quality
from tests.llm.brute_force import text_measures
from tests.llm.corpora import make_documents, random_text, with_edge_case_rows
from tests.support import get_query_plan

# Each synthetic text is constructed to fail one rule.
LOW_QUALITY_TEXTS = {
    "few_words": random_text(49, 1),
    "repeated_words": " ".join([random_text(30, 2)] * 2),
    "symbols": random_text(60, 3).replace(" ", " #"),
    "capitals": random_text(60, 4).upper(),
    "few_letters": random_text(60, 5).replace(" ", " 1234567 "),
    "duplicate_lines": random_text(100, 6) + f"\n{random_text(10, 0)}" * 8,
    "word_length": " ".join(random_text(5, n).replace(" ", "") for n in range(60)),
}


def test_metrics_match_brute_force(spark):
    texts = [
        "a b c",
        "a a a a",
        "a b c x a b c",
        "a b\nc a b c a",
        "#a|\n#a|\n \n \n#a| \n\U0001f600 b",
    ]
    rows = with_edge_case_rows(
        dict(enumerate([*texts, random_text(60_000, "long"), "a b " * 30_000]))
    )
    actual = quality.quality_report(make_documents(spark, rows)).collect()
    assert [row[:6] for row in actual] == [
        (doc_id, *text_measures(text)) for doc_id, text in rows
    ]
    assert [row.doc_id for row in actual if row.kept or not row.base_failed] == [5]


@pytest.mark.parametrize("sample_rows", [1, 1000])
def test_each_rule_rejects_its_text_regardless_of_sample_size(spark, sample_rows):
    rows = with_edge_case_rows(
        {20: random_text(50, 7), 21: random_text(40_000, 8)}
        | dict(enumerate(LOW_QUALITY_TEXTS.values()))
    )
    result_df = quality.evaluate_quality(
        make_documents(spark, rows), sample_rows=sample_rows
    )
    actual = result_df.collect()
    assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in rows]
    assert [row.doc_id for row in actual if row.kept] == [20, 21, 20]
    assert [row.rejected_by for row in actual[2 : 2 + len(LOW_QUALITY_TEXTS)]] == list(
        LOW_QUALITY_TEXTS
    )
    assert not any(
        name in get_query_plan(result_df) for name in ("Python", "Arrow", "Exchange")
    )


def test_rules_are_ordered_by_conditional_rejection_rate_per_cost():
    costs = {"slow": 100, "twin": 11, "cheap": 10, "idle": 1}
    steps = quality.order_rules(
        costs, [({"cheap", "twin"}, 20), ({"slow"}, 40), (set(), 40)]
    )
    assert steps == [
        ("cheap", 10, 0.2),
        ("slow", 100, 0.5),
        ("idle", 1, 0),
        ("twin", 11, 0),
    ]


def test_estimates_cost_and_selectivity_from_sample(spark):
    rules = {
        "slow": lambda text: (sha2(repeat(text, 20_000), 512) != "")
        & text.startswith("x"),
        "fast": lambda text: text.startswith("y"),
    }
    rows = [(n, "xyzz"[n % 4] + random_text(10, n)) for n in range(100)]
    fast, slow = quality.plan_cascade(make_documents(spark, rows), rules)
    assert (fast.rule, fast.rejected_share, slow.rejected_share) == (
        "fast",
        1 / 4,
        1 / 3,
    )
    assert slow.nanoseconds > fast.nanoseconds > 0


def test_cascade_short_circuits_on_first_failure(spark):
    rules = {
        "first": lambda text: text == "a",
        "second": lambda text: raise_error(text).isNull(),
    }
    failure = quality.first_failure(
        col("text"), [quality.CascadeStep(rule, 1, 1) for rule in rules], rules
    )
    assert make_documents(spark, [(1, "a")]).select(failure).collect() == [("first",)]


def test_empty_table(spark):
    assert quality.evaluate_quality(make_documents(spark, [])).collect() == []
