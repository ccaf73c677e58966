"""Tests for byte and passage deduplication and suffix sorting against brute-force references."""

import random
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfrank.llm.hashing import hash_slices, rabin_karp
from shelfrank.llm.substring_dedup import remove_repeated_passages
from shelfrank.llm.suffix_array import COVER, PERIOD, SuffixSorter
from shelfrank.llm.suffix_dedup import remove_repeated_bytes
from tests import support
from tests.llm.brute_force import find_duplicate_positions
from tests.llm.corpora import (
    collect_by_id,
    make_documents,
    random_text,
    replace_words,
    canonical_texts_by_id,
    with_edge_case_rows,
)


def positions_to_intervals(positions):
    runs = [
        list(run)
        for _, run in groupby(
            enumerate(sorted(positions)), lambda pair: pair[1] - pair[0]
        )
    ]
    return [(run[0][1], run[-1][1] + 1) for run in runs]


@pytest.fixture(scope="module")
def rows():
    passage = random_text(70, "passage")
    long_text = random_text(30_000, "long")
    words = passage.split()
    texts = {
        7: f"{random_text(30, 1)} {passage} {random_text(30, 2)}",
        3: passage,
        9: "\n\t".join(words),
        10: " ".join(words[:49]),
        11: " ".join(words[:50]),
        12: replace_words(passage, 55),
        13: " ".join([random_text(60, "twice")] * 2),
        14: " ".join(words[:30]),
        15: " ".join(words[30:]),
        20: long_text,
        21: long_text[-9000:] + random_text(9, 3),
        30: "ab " * 400,
        31: "ab " * 300 + "\0" * 200,
        32: "\0" * 70,
    }
    texts |= {
        100 + n: f"{random_text(n % 7, n)} {' '.join(words[5:60])} {random_text(5, -n)}"
        for n in range(60)
    }
    return with_edge_case_rows(texts)


@pytest.mark.parametrize(
    "options", [{}, {"shard_bytes": 9000, "crowded": 5}, {"length": 5}, {"length": 90}]
)
def test_byte_dedup_matches_brute_force(spark, rows, options):
    texts = {
        doc_id: text.encode() for doc_id, text in canonical_texts_by_id(rows).items()
    }
    expected = find_duplicate_positions(texts, options.get("length", 50))
    actual = collect_by_id(
        remove_repeated_bytes(make_documents(spark, rows), **options)
    )
    assert actual.keys() == texts.keys() and any(expected.values())
    for doc_id, text in texts.items():
        retained = bytes(
            byte for pos, byte in enumerate(text) if pos not in expected[doc_id]
        )
        assert tuple(actual[doc_id])[1:] == (
            retained,
            len(text),
            len(expected[doc_id]),
            positions_to_intervals(expected[doc_id]),
        )


@pytest.mark.parametrize("window", [50, 3])
def test_passage_dedup_matches_brute_force(spark, rows, window):
    words = {
        doc_id: tuple(text.encode().split())
        for doc_id, text in canonical_texts_by_id(rows).items()
    }
    expected = find_duplicate_positions(words, window)
    actual = collect_by_id(
        remove_repeated_passages(make_documents(spark, rows), window)
    )
    assert actual.keys() == words.keys() and any(expected.values())
    for doc_id, row in actual.items():
        assert row.text.encode().split() == [
            w for pos, w in enumerate(words[doc_id]) if pos not in expected[doc_id]
        ]
        assert tuple(row)[2:] == (
            len(words[doc_id]),
            len(expected[doc_id]),
            positions_to_intervals(expected[doc_id]),
        )


def test_documents_are_not_shuffled_when_duplicate_positions_fit_in_broadcast(spark):
    with support.settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        deduped_df = remove_repeated_passages(
            make_documents(spark, [(1, "b c d"), (2, "a b c d")]), window=3
        )
        assert "hashpartitioning" not in support.get_query_plan(deduped_df)
        assert collect_by_id(deduped_df)[2].text == "a "
    with support.settings(spark, support.LARGE_CLUSTER_CONF):
        assert collect_by_id(
            remove_repeated_passages(
                make_documents(spark, [(1, "b c d"), (2, "a b c d")]), 3
            )
        ) == collect_by_id(deduped_df)


def test_passage_dedup_preserves_whitespace_of_remaining_words(spark):
    actual = collect_by_id(
        remove_repeated_passages(
            make_documents(spark, [(1, "b c d"), (2, " a\n\nb  c d\te\n")]), window=3
        )
    )
    assert (actual[1].text, actual[2].text) == ("b c d", " a\n\ne\n")


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_passages])
def test_dedup_handles_empty_input_and_null_text(spark, remove):
    assert remove(make_documents(spark, [])).collect() == []
    assert [
        row.n_removed for row in remove(make_documents(spark, [(1, None)])).collect()
    ] == [0]


def test_difference_cover_generates_every_residue():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


@settings(deadline=None, max_examples=60)
@given(
    st.lists(
        st.tuples(
            st.sampled_from([b"\0", b"a", b"ab", b"aab\xff", b"abcdefghi"]),
            st.integers(1, 150),
        )
    )
)
def test_sorted_buckets_form_suffix_array_with_long_common_prefixes(runs):
    text = b"".join(pattern * repeats for pattern, repeats in runs[:5]) * 2
    buckets = SuffixSorter(np.frombuffer(text, np.uint8)).sorted_buckets(
        np.arange(len(text)), bucket_size=100
    )
    assert [pos for bucket in buckets for pos in bucket] == sorted(
        range(len(text)), key=lambda pos: text[pos:]
    )


def test_buckets_stay_under_twice_target_size():
    text = np.frombuffer(random.Random(0).randbytes(50_000), np.uint8)
    assert (
        max(
            map(
                len,
                SuffixSorter(text).sorted_buckets(
                    np.arange(len(text)), bucket_size=1000
                ),
            )
        )
        < 2000
    )


def test_rolling_hash_matches_polynomial_definition():
    values = np.random.default_rng(0).integers(2**64, size=40, dtype=np.uint64)
    base = 1_000_003
    expected = [
        sum(int(values[start + n]) * base ** (6 - n) for n in range(7)) % 2**64
        for start in range(34)
    ]
    assert rabin_karp(values, 7, base).tolist() == expected


def test_slice_hashes_match_iff_contents_match():
    data = b"a\0\0" + b"abcdefgh" * 4 + b"12345678abcdefgh12345678"
    slices = [
        (start, end)
        for start in range(len(data))
        for end in range(start + 1, len(data) + 1)
    ]
    hashes = hash_slices(np.frombuffer(data, np.uint8), *np.array(slices).T).tolist()
    contents = [data[start:end] for start, end in slices]
    assert len(set(hashes)) == len(set(contents)) == len(set(zip(hashes, contents)))
