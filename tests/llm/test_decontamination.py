"""Test spaced-seed overlap detection against a brute-force comparison of every alignment."""

import random
import re
from itertools import combinations

import pytest

from shelfrank.llm.decontamination import MatchConfig, find_overlaps, flag_contaminated
from tests.llm.corpora import (
    collect_by_id,
    make_documents,
    random_text,
    replace_words,
    canonical_texts_by_id,
    with_edge_case_rows,
)

ITEMS_SCHEMA = "item_id long, text string"


def brute_force_overlaps(doc_text, item_text):
    doc_words, item_words = (
        re.findall(r"[^\W_]+", (text or "").lower()) for text in (doc_text, item_text)
    )
    for diagonal in range(-len(item_words), len(doc_words)):
        matches = [
            i
            for i, word in enumerate(item_words, diagonal)
            if 0 <= i < len(doc_words) and doc_words[i] == word
        ]
        windows = [
            (first, last)
            for first, last in zip(matches, matches[10:])
            if last - first < 13
        ]
        if windows:
            yield windows[0][0], windows[-1][1] + 1, windows[0][0] - diagonal


def test_overlaps_match_brute_force(spark, either_plan):
    rng = random.Random(0)
    short_item = random_text(13, "short")
    long_item = random_text(40, "long")
    items = [
        (1, short_item),
        (2, long_item),
        (2, long_item),
        (3, None),
        (4, ""),
        (5, random_text(10, "tiny")),
        (None, random_text(20, "no id")),
    ]
    variants = [
        replace_words(short_item, *positions)
        for n in (2, 3)
        for positions in combinations(range(13), n)
    ]
    variants += [
        replace_words(long_item, *rng.sample(range(40), n % 14)) for n in range(60)
    ]
    variants += [
        long_item.upper().replace(" ", ",\n“"),
        f"{long_item} {long_item}",
        random_text(10, "tiny"),
        random_text(20, "no id"),
    ]
    rows = [
        (n, f"{random_text(n % 4, n)} {text} {random_text(n % 3, -n)}")
        for n, text in enumerate(variants)
    ]
    expected = {
        (doc_id, item_id, *overlap)
        for doc_id, text in rows
        for item_id, item in items
        for overlap in brute_force_overlaps(text, item)
    }
    actual = find_overlaps(
        make_documents(spark, rows), make_documents(spark, items, ITEMS_SCHEMA)
    ).collect()
    assert len(actual) == len(expected) and set(actual) == expected
    assert {row.doc_id for row in actual if row.item_id == 1} == set(range(78))


def test_returns_contamination_flag_for_every_document(spark):
    item = random_text(30, "item")
    rows = with_edge_case_rows(
        {1: f"{random_text(200_000, 1)} {item}", 2: random_text(500, 2)}
    )
    actual = collect_by_id(
        flag_contaminated(
            make_documents(spark, rows),
            make_documents(spark, [(9, item), (8, item)], ITEMS_SCHEMA),
        )
    )
    assert actual == {
        doc_id: (doc_id, False, 0, 0, None) for doc_id in canonical_texts_by_id(rows)
    } | {1: (1, True, 2, 30, 8)}


def test_empty_tables(spark):
    rows = [(1, random_text(20, 1))]
    assert (
        flag_contaminated(
            make_documents(spark, []), make_documents(spark, rows, ITEMS_SCHEMA)
        ).collect()
        == []
    )
    assert (
        not flag_contaminated(
            make_documents(spark, rows), make_documents(spark, [], ITEMS_SCHEMA)
        )
        .first()
        .contaminated
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="would miss"):
        MatchConfig(masks=("111111",))
