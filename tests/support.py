"""Test helpers for building small tables, comparing results and computing brute-force references."""

import io
import itertools
import math
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pytest

from shelfrank.operators.skew import HOT_KEY_ROWS_SETTING
from shelfrank.sources.tables import small_table

INTERACTIONS_DDL = (
    "user_id long, book_id long, is_read int, rating int, is_reviewed int"
)
RATINGS_DDL = "user_id long, book_id long, rating int"
SCORED_DDL = f"{RATINGS_DDL}, prediction double"
USER_FACTORS = "user_id long, features array<float>"
BOOK_FACTORS = "book_id long, features array<float>"
CHANGES_DDL = f"change_id long, changed_at timestamp_ntz, {INTERACTIONS_DDL}"
LINES_DDL = "line_id long, file_name string, line_no long, raw_line string"

# Forces large-table code paths on a few hundred rows: no broadcasts, hot-key handling, many partitions.
LARGE_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    HOT_KEY_ROWS_SETTING: "30",
}


@contextmanager
def settings(spark, values):
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def store(spark, path, rows, schema):
    """Append rows to a Parquet directory as a single file and return the directory path."""
    small_table(spark, rows, schema).coalesce(1).write.mode("append").parquet(str(path))
    return str(path)


def collect_multiset(df):
    """Collect the rows of a DataFrame as a multiset of tuples."""
    return Counter(map(tuple, df.collect()))


def get_query_plan(df):
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def connect_duckdb(data_dir):
    """Return a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def assert_rows_close(actual, expected):
    """Assert that two collections of rows match within floating-point tolerance, ignoring order."""

    def sort_key(row):
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    actual = sorted(map(tuple, actual), key=sort_key)
    expected = sorted(map(tuple, expected), key=sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(x, rel=1e-9) if isinstance(x, float) else x
                for x in expected_row
            )


def collect_vectors(df):
    """Collect a DataFrame of ids and features into a dict of arrays keyed by id."""
    return {row[0]: np.array(row.features) for row in df.collect()}


def make_synthetic_ratings(n_users=120, n_books=40, seed=5):
    """Generate ratings from rank-2 latent factors, with user ids that collide if truncated to 32 bits."""
    rng = np.random.default_rng(seed)
    ratings = np.rint(
        rng.uniform(0, 1.6, (n_users, 2)) @ rng.uniform(0, 1.6, (2, n_books))
    )
    observed_pairs = np.argwhere(rng.random(ratings.shape) < 0.7).tolist()
    return [
        (user // 2 + user % 2 * 2**32, book, int(ratings[user, book]))
        for user, book in observed_pairs
    ]


def ridge_loss(features, fixed_factors, ratings, reg_param):
    return float(
        ((ratings - fixed_factors @ features) ** 2).sum()
        + reg_param * len(ratings) * features @ features
    )


def brute_force_nonnegative_ridge(fixed_factors, ratings, reg_param):
    """Solve non-negative ridge regression by trying every subset of non-zero features."""
    fixed_factors, ratings = np.array(fixed_factors, dtype=float), np.array(
        ratings, dtype=float
    )
    rank = fixed_factors.shape[1]
    gram = fixed_factors.T @ fixed_factors + reg_param * len(ratings) * np.eye(rank)
    rhs = fixed_factors.T @ ratings
    feasible = []
    for mask in map(np.array, itertools.product([False, True], repeat=rank)):
        features = np.zeros(rank)
        features[mask] = np.linalg.solve(gram[mask][:, mask], rhs[mask])
        if features.min() >= 0:
            feasible.append(features)
    return min(
        feasible,
        key=lambda features: ridge_loss(features, fixed_factors, ratings, reg_param),
    )


def solve_reference_factors(triples, fixed_factors, reg_param=0.1):
    """Run ``brute_force_nonnegative_ridge`` per id on (id, other_id, rating) rows whose other_id has factors."""
    ratings_by_id = {}
    for key, other_id, rating in triples:
        if key is not None and rating is not None and other_id in fixed_factors:
            ratings_by_id.setdefault(key, []).append((fixed_factors[other_id], rating))
    return {
        key: brute_force_nonnegative_ridge(*zip(*rows), reg_param)
        for key, rows in ratings_by_id.items()
    }


def swap_user_and_book(triples):
    return [(book, user, rating) for user, book, rating in triples]


def assert_vectors_close(actual, expected, tolerance=1e-9):
    assert actual.keys() == expected.keys()
    for key, features in expected.items():
        np.testing.assert_allclose(
            actual[key], features, atol=tolerance, err_msg=f"id {key}"
        )


def brute_force_recommendations(users, books, shelved, k):
    """Score all unshelved books and return each user's top k as (user, rank, book, score) rows."""
    rows = []
    for user, user_vector in users.items():
        scores = {
            book: math.fsum(user_vector * books[book])
            for book in books
            if (user, book) not in shelved
        }
        top_books = sorted(scores, key=lambda book: (-scores[book], book))[:k]
        rows += [
            (user, rank, book, scores[book]) for rank, book in enumerate(top_books, 1)
        ]
    return rows
