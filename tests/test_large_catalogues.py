"""Tests for searching catalogues that are too large to broadcast, with cells grouped into blocks."""

import numpy as np
import pyarrow as pa
import pytest

from shelfrank.functions.arrays import from_matrix
from shelfrank.functions.cell_products import CellBlock
from shelfrank.functions.top_products import ItemBlock
from shelfrank.operators import recommending, search
from tests.support import assert_rows_close, brute_force_recommendations
from tests.test_recommending import (
    make_edge_case_dataset,
    make_model,
    make_shelved_table,
)


@pytest.fixture
def small_blocks(monkeypatch):
    """Force the large-catalogue code path on 120 books, with 8 items per cell and up to 16 cells per block."""
    for name, value in {
        "_BROADCAST_VALUES": 4,
        "_ITEMS_PER_CELL": 8,
        "_MOST_CELLS_PER_BLOCK": 16,
    }.items():
        monkeypatch.setattr(search, name, value)


@pytest.mark.parametrize("k", [1, 7, 400, 5000])
def test_cell_pruning_within_task_preserves_results(k):
    rng = np.random.default_rng(k)
    users = rng.normal(size=(120, 3))
    books = rng.normal(size=(3000, 3))
    books[::4], books[1::50] = [1, 1, 1], 0
    cells = (books > 0) @ [1, 2, 4] + 8 * np.linalg.norm(2 * books, axis=1).astype(int)
    items = pa.table(
        {"item": rng.permutation(3000), "cell": cells, "features": from_matrix(books)}
    )
    excluded = [rng.choice(3005, rng.choice([1, 9, 3000])) for _ in users]
    min_scores = rng.choice([-np.inf, -1, 2, 99], len(users))
    requests = pa.table(
        {
            "query": range(120),
            "features": from_matrix(users),
            "excluded": excluded,
            "floor": min_scores,
        }
    )
    actual, expected = (
        pa.Table.from_batches(block_cls(items).answer(requests, k))
        for block_cls in (CellBlock, ItemBlock)
    )
    assert actual.equals(expected)


@pytest.mark.parametrize("scale", [1e-60, 1, 1e60])
def test_prunes_most_cells_and_ranks_near_ties_exactly(scale, monkeypatch):
    rng = np.random.default_rng(0)
    users = rng.random((50, 10))
    books = scale * rng.random((8000, 10))
    books[4000:] = books[:4000] * (1 + 1e-10)
    items = pa.table(
        {
            "item": range(8000),
            "cell": rng.integers(200, size=8000),
            "features": from_matrix(books),
        }
    )
    requests = {
        "query": range(50),
        "features": from_matrix(users),
        "excluded": [[0]] * 50,
        "floor": [-np.inf] * 50,
    }
    cell_block, scored = CellBlock(items), []
    monkeypatch.setattr(
        cell_block,
        "_scores",
        lambda *args: scored.extend(args[1]) or ItemBlock._scores(cell_block, *args),
    )
    actual, expected = (
        pa.Table.from_batches(block.answer(pa.table(requests), 3))
        for block in (cell_block, ItemBlock(items))
    )
    assert actual.equals(expected)
    assert len(scored) < 50 * 40


def test_users_are_replicated_per_block_not_per_cell(spark, small_blocks, monkeypatch):
    request_counts = []
    original_search_blocks = search.search_blocks
    monkeypatch.setattr(
        search,
        "search_blocks",
        lambda *args: request_counts.append(args[0].count())
        or original_search_blocks(*args),
    )
    users, books, shelved = make_edge_case_dataset()
    result_df = recommending.recommend(
        make_model(spark, users, books), make_shelved_table(spark, shelved), 60
    )
    assert_rows_close(
        result_df.collect(), brute_force_recommendations(users, books, shelved, 60)
    )
    assert 0 < sum(request_counts) <= 6 * len(users)


def test_catalogue_metrics_prune_users_with_no_possible_hit(
    spark, small_blocks, monkeypatch
):
    users, books, shelved = make_edge_case_dataset()
    ranked_books = {
        (user, rank): book
        for user, rank, book, _ in brute_force_recommendations(
            users, books, shelved, 120
        )
    }
    lowest_ranked = {user: book for (user, _), book in ranked_books.items()}
    holdout = [(user, ranked_books[user, 3]) for user in range(5, 10)] + [
        (user, lowest_ranked[user]) for user in range(10, 25)
    ]
    captured_rows = []
    original_places = recommending.places
    monkeypatch.setattr(
        recommending,
        "places",
        lambda df: captured_rows.extend(df.collect()) or original_places(df),
    )
    tables = make_shelved_table(spark, shelved), make_shelved_table(spark, holdout)
    metrics_df = recommending.catalogue_metrics(
        make_model(spark, users, books), *tables, k=3
    )
    assert_rows_close(metrics_df.collect(), [(20, 1 / 12, 1 / 12, 1 / 8)])
    assert sorted(row.query for row in captured_rows) == list(range(5, 10))
