"""Tests that item co-occurrence returns exact neighbours while pruning candidate pairs."""

import numpy as np
import pyarrow as pa
import pytest

from shelfrank.operators import cooccurrence
from shelfrank.sources.tables import small_table
from tests.support import assert_rows_close


def reference_neighbours(likes, k, min_shared):
    users_by_book, rows = {}, []
    for user, book in likes:
        users_by_book.setdefault(book, set()).add(user)
    for book, users in users_by_book.items():
        candidates = sorted(
            (
                -len(users & other_users) / len(users | other_users),
                other,
                len(users & other_users),
            )
            for other, other_users in users_by_book.items()
        )
        neighbours = [
            (other, n_shared, -neg_jaccard)
            for neg_jaccard, other, n_shared in candidates
            if other != book and n_shared >= min_shared
        ]
        rows += [(book, rank, *entry) for rank, entry in enumerate(neighbours[:k], 1)]
    return rows


@pytest.mark.parametrize(
    ("min_shared", "block_size"), [(1, None), (2, 50), (3, None), (99, None)]
)
def test_cooccurrence_matches_reference_with_heavy_users(spark, min_shared, block_size):
    likes = [
        (f"u{user}", book)
        for user, book in np.random.default_rng(2)
        .integers([40, 120], size=(700, 2))
        .tolist()
    ]
    likes += [("all", book) for book in range(130)] + [
        ("half", book) for book in range(0, 130, 2)
    ]
    likes_df = small_table(spark, likes, "user_id string, book_id long")
    result_df = cooccurrence.find_cooccurring_items(likes_df, 3, min_shared, block_size)
    assert_rows_close(result_df.collect(), reference_neighbours(likes, 3, min_shared))


def test_heavy_user_alone_generates_no_candidate_pairs():
    slots = pa.array([np.arange(10**6), [5, 999_999]], pa.list_(pa.int32()))
    block = cooccurrence._Block(
        0, pa.table({"user": [1, 2], "slots": slots}), skipped=[1]
    )
    actual = [
        entry
        for batch in block.shared_with(block, min_shared=2)
        for entry in zip(*batch)
    ]
    assert actual == [(5, 999_999, 2), (999_999, 5, 2)]


def test_large_sparse_catalogue_is_shuffled_without_replication(spark, monkeypatch):
    pack_counts = []
    original_packs_by_tile = cooccurrence._packs_by_tile

    def spy_packs_by_tile(*args):
        pack_counts.append(original_packs_by_tile(*args).count())
        return original_packs_by_tile(*args)

    monkeypatch.setattr(cooccurrence, "_packs_by_tile", spy_packs_by_tile)
    likes_df = spark.range(40_000).selectExpr(
        "id DIV 2 AS user_id", "id DIV 4 * 2 + id % 2 AS book_id"
    )
    assert (
        cooccurrence.find_cooccurring_items(likes_df)
        .where("other_book_id = book_id ^ 1 AND similarity = 1")
        .count()
        == 20_000
    )
    assert pack_counts == [1]
