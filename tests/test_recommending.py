"""Tests for recommendations and similar-book search against brute-force scoring."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from shelfrank.functions.arrays import from_matrix
from shelfrank.functions.top_products import ItemBlock
from shelfrank.operators import cells, search
from shelfrank.operators.model import FactorModel
from shelfrank.operators.recommending import (
    APPROXIMATE_RECALL,
    recommend_popular_items,
    recommend,
    similar_items,
)
from shelfrank.queries import serving
from shelfrank.sources.scratch import materialize
from shelfrank.sources.tables import small_table
from tests.support import (
    assert_rows_close,
    collect_multiset,
    brute_force_recommendations,
    connect_duckdb,
    collect_vectors,
)


def make_model(spark, users, books, id_type="long"):
    def make_factors_df(id_col, vectors):
        rows = [(entity_id, vector.tolist()) for entity_id, vector in vectors.items()]
        return small_table(spark, rows, f"{id_col} {id_type}, features array<float>")

    return FactorModel.from_tables(
        make_factors_df("user_id", users), make_factors_df("book_id", books)
    )


def make_edge_case_dataset(cast_id=int):
    """Build a dataset with zero and duplicate vectors, where one user has shelved all books and another nearly all."""
    rng = np.random.default_rng(11)
    users, books = (
        rng.gamma(1, 1, (size, 4)).astype("float32").astype(float) for size in (25, 120)
    )
    users[3] = books[5] = 0
    books[60:100] = books[7]
    shelved = {
        (user, book) for user in range(20) for book in rng.choice(120, 30).tolist()
    }
    shelved |= (
        {(0, book) for book in range(120)}
        | {(1, book) for book in range(3, 120)}
        | {(3, 0), (99, 1), (2, 999)}
    )
    users, books = (
        {cast_id(index): vector for index, vector in enumerate(factors)}
        for factors in (users, books)
    )
    return users, books, {(cast_id(user), cast_id(book)) for user, book in shelved}


def make_shelved_table(spark, shelved, id_type="long"):
    return small_table(
        spark,
        [*shelved, *shelved, (None, None)],
        f"user_id {id_type}, book_id {id_type}",
    )


@hypothesis_settings(max_examples=40, deadline=None, database=None, derandomize=True)
@given(
    st.sampled_from([(300, 1), (300, 40), (6, 3000)]),
    st.sampled_from([1, 7, 200]),
    st.integers(0, 999),
)
def test_block_search_is_exact_across_batches_with_many_ties(sizes, k, seed):
    rng = np.random.default_rng(seed)
    users, books = (
        rng.normal(size=(size, 3)).astype("float32").astype(float) for size in sizes
    )
    books[rng.random(len(books)) < 0.6], users[::5] = [2, 2, 2], 0
    excluded = [
        rng.choice(len(books) + 5, rng.choice([0, 9, len(books)])).tolist()
        for _ in users
    ]
    requests = {
        "query": range(len(users)),
        "features": list(users),
        "floor": np.full(len(users), -np.inf),
    }
    requests["excluded"] = pa.array(
        [book_ids or None for book_ids in excluded], pa.list_(pa.int64())
    )
    block = ItemBlock(pa.table({"item": range(len(books)), "features": list(books)}))
    actual = pa.Table.from_batches(block.answer(pa.table(requests), k)).to_pylist()
    shelved = {
        (user, book) for user, book_ids in enumerate(excluded) for book in book_ids
    }
    expected = brute_force_recommendations(
        dict(enumerate(users)), dict(enumerate(books)), shelved, k
    )
    assert [(row["query"], book) for row in actual for book in row["items"]] == [
        (row[0], row[2]) for row in expected
    ]


@pytest.mark.parametrize(
    ("block_size", "name", "id_type"),
    [(None, str, "string"), (16, int, "long"), (3, str, "string")],
)
def test_recommendations_are_exact_for_any_block_size(
    spark, either_plan, block_size, name, id_type
):
    users, books, shelved = make_edge_case_dataset(name)
    recs_df = recommend(
        make_model(spark, users, books, id_type),
        make_shelved_table(spark, shelved, id_type),
        5,
        block_size,
    )
    assert_rows_close(
        recs_df.collect(), brute_force_recommendations(users, books, shelved, 5)
    )


def test_empty_catalog_returns_no_recommendations(spark):
    model = make_model(spark, {1: np.ones(2)}, {})
    assert recommend(model, make_shelved_table(spark, [])).collect() == []
    assert recommend(model, make_shelved_table(spark, []), recall=0.9).collect() == []
    assert similar_items(model.items).collect() == []


def test_top_k_is_complete_with_low_recall_and_multiple_pages(spark, monkeypatch):
    monkeypatch.setattr(cells, "_VALUES_PER_PAGE", 20)
    users, books, shelved = make_edge_case_dataset()
    recs = recommend(
        make_model(spark, users, books),
        make_shelved_table(spark, shelved),
        5,
        cell_size=30,
        recall=0.1,
    ).collect()
    assert sorted(row[:2] for row in recs) == sorted(
        row[:2] for row in brute_force_recommendations(users, books, shelved, 5)
    )
    assert all(
        (u, b) not in shelved and score == pytest.approx(users[u] @ books[b])
        for u, _, b, score in recs
    )


def make_large_model(spark, n_books, rank, norm_sigma):
    """Return a model with 2,000 users, along with each user's tenth-highest score."""
    rng = np.random.default_rng(4)
    users, books = (rng.gamma(1, 1, (size, rank)) for size in (2000, n_books))
    books *= rng.lognormal(0, norm_sigma, (n_books, 1)) / np.linalg.norm(
        books, axis=1, keepdims=True
    )
    factor_dfs = (
        materialize(
            spark.createDataFrame(
                pa.table(
                    {id_col: np.arange(len(factors)), "features": from_matrix(factors)}
                )
            )
        )
        for id_col, factors in (("user_id", users), ("book_id", books))
    )
    cutoff_scores = [
        np.partition(batch @ books.T, -10)[:, -10].copy()
        for batch in np.split(users, 20)
    ]
    return FactorModel(*factor_dfs, rank), np.concatenate(cutoff_scores)


def recall_at_10(recs, cutoff_scores):
    recs = recs.toArrow()
    assert len(recs) == 10 * len(cutoff_scores)
    return np.mean(np.asarray(recs["score"]) >= cutoff_scores[recs["user_id"]] - 1e-9)


@pytest.mark.parametrize(("rank", "length_spread"), [(10, 0), (10, 0.3), (50, 0)])
def test_approximate_search_meets_recall_target_on_large_catalog(
    spark, rank, length_spread
):
    model, cutoff_scores = make_large_model(spark, 100_000, rank, length_spread)
    assert (
        recall_at_10(
            recommend(model, make_shelved_table(spark, []), recall=APPROXIMATE_RECALL),
            cutoff_scores,
        )
        >= 0.9
    )


def test_exact_search_prunes_most_cells_when_book_norms_are_equal(spark, monkeypatch):
    request_counts = []
    search_blocks = search.search_blocks

    def search_blocks_spy(requests_df, *args):
        request_counts.append(requests_df.count())
        return search_blocks(requests_df, *args)

    monkeypatch.setattr(search, "search_blocks", search_blocks_spy)
    model, cutoff_scores = make_large_model(spark, 100_000, 10, 0)
    assert (
        recall_at_10(
            recommend(model, make_shelved_table(spark, []), cell_size=500),
            cutoff_scores,
        )
        == 1
    )
    assert sum(request_counts) < 0.35 * len(cutoff_scores) * 100_000 / 500


def test_approximate_search_meets_recall_target_on_sample_data(spark, small_dir):
    approx_recs = serving.approx_recommend_top_books(spark, small_dir).collect()
    exact_recs = (
        connect_duckdb(small_dir).sql(serving.RECOMMEND_TOP_BOOKS_SQL).fetchall()
    )
    assert sorted(row[:2] for row in approx_recs) == sorted(
        row[:2] for row in exact_recs
    )
    ground_truth = {(user, book, score) for user, _, book, score in exact_recs}
    assert (
        np.mean(
            [
                (user, book, score) in ground_truth
                for user, _, book, score in approx_recs
            ]
        )
        >= 0.9
    )


def neighbour_recall(books, rows, k):
    """Check that neighbour lists are complete, sorted and correctly scored, then return recall@k, counting ties."""
    normalized = {
        book: vector / np.linalg.norm(vector)
        for book, vector in books.items()
        if vector.any()
    }
    book_index = {book: index for index, book in enumerate(normalized)}
    similarities = (
        np.array(list(normalized.values())) @ np.array(list(normalized.values())).T
    )
    np.fill_diagonal(similarities, -np.inf)
    k = min(k, len(normalized) - 1)
    assert sorted(row[:2] for row in rows) == [
        (book, rank) for book in sorted(normalized) for rank in range(1, k + 1)
    ]
    assert sorted(rows) == sorted(rows, key=lambda row: (row[0], -row[3], row[2]))
    assert len({(row[0], row[2]) for row in rows}) == len(rows)
    expected_scores = np.array(
        [similarities[book_index[row[0]], book_index[row[2]]] for row in rows]
    )
    np.testing.assert_allclose([row[3] for row in rows], expected_scores, atol=1e-12)
    cutoff_scores = np.sort(similarities)[:, -k]
    return np.mean(
        expected_scores >= cutoff_scores[[book_index[row[0]] for row in rows]] - 1e-9
    )


def test_similar_books_meet_recall_target_on_sample_data(spark, small_dir):
    factors_df = spark.read.parquet(f"{small_dir}/book_factors.parquet")
    assert (
        neighbour_recall(
            collect_vectors(factors_df),
            serving.approx_similar_books(spark, small_dir).collect(),
            10,
        )
        >= 0.9
    )
    assert (
        neighbour_recall(
            collect_vectors(factors_df),
            similar_items(factors_df, cell_size=40).collect(),
            10,
        )
        >= 0.9
    )


def test_similar_books_meet_recall_target_on_large_catalog(spark):
    books = np.random.default_rng(5).gamma(1, 1, (100_000, 10))
    factors_df = spark.createDataFrame(
        pa.table({"book_id": np.arange(len(books)), "features": from_matrix(books)})
    )
    neighbours = similar_items(materialize(factors_df)).toArrow()
    book_ids = np.asarray(neighbours["book_id"])
    similarities = np.asarray(neighbours["similarity"])
    assert np.array_equal(np.bincount(book_ids), np.full(len(books), 10))

    # Check every 50th book by brute force. Each book is its own closest match, so the top-10 cutoff is the 11th score.
    normalized = books / np.linalg.norm(books, axis=1, keepdims=True)
    is_sampled = book_ids % 50 == 0
    cutoff_scores = np.concatenate(
        [
            np.partition(batch @ normalized.T, -11)[:, -11].copy()
            for batch in np.split(normalized[::50], 20)
        ]
    )
    assert (
        np.mean(
            similarities[is_sampled] >= cutoff_scores[book_ids[is_sampled] // 50] - 1e-9
        )
        >= 0.9
    )


@pytest.mark.parametrize(("k", "cell_size"), [(5, 500), (200, 4)])
def test_similar_books_with_duplicate_vectors_and_undersized_cells(spark, k, cell_size):
    users, books, _ = make_edge_case_dataset()
    rows = similar_items(make_model(spark, users, books).items, k, cell_size).collect()
    assert neighbour_recall(books, rows, k) == 1


def test_popular_recommendations_skip_long_runs_of_shelved_books(spark, either_plan):
    base_pairs = {(1, book) for book in range(200)} | {
        (2, book) for book in (63, 64, 150)
    }
    heavy_user_pairs = {(3, book) for book in range(200) if book not in (63, 64, 150)}
    target_users_df = small_table(
        spark, [(1,), (3,), (3,), (9,), (None,)], "user_id long"
    )
    recs_df = recommend_popular_items(
        make_shelved_table(spark, base_pairs | heavy_user_pairs), 4, target_users_df
    )
    expected = [
        (3, 1, 63, 2),
        (3, 2, 64, 2),
        (3, 3, 150, 2),
        *((9, book + 1, book, 2) for book in range(4)),
    ]
    assert sorted(collect_multiset(recs_df).elements()) == expected


def test_recommendations_for_string_ids_are_unseen_and_highly_rated(spark, small_dir):
    recs = serving.recommend_for_text_ids(spark, small_dir).toArrow().to_pandas()
    ratings = (
        connect_duckdb(small_dir)
        .sql("SELECT user_id, book_id, rating FROM genre_interactions")
        .df()
        .dropna()
    )
    n_unseen = ratings.book_id.nunique() - ratings.groupby("user_id").book_id.nunique()
    assert (
        recs.groupby("user_id").book_id.nunique().to_dict()
        == n_unseen[n_unseen > 0].clip(upper=10).to_dict()
    )
    assert recs.merge(ratings).empty
    sorted_recs = recs.sort_values(["score", "book_id"], ascending=[False, True])
    assert (sorted_recs.groupby("user_id").cumcount() + 1 == sorted_recs.place).all()
    assert (
        ratings.groupby("book_id").rating.mean()[recs.book_id].mean()
        > ratings.rating.mean()
    )
