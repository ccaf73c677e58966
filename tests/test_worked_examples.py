"""Test queries against hand-computed results on small tables with nulls, duplicates and ties."""

import hashlib
from concurrent.futures import ThreadPoolExecutor
from fractions import Fraction
from itertools import count, islice
from math import log, sqrt

import pytest

from shelfrank.operators.cooccurrence import find_cooccurring_items
from shelfrank.queries.registry import QUERIES
from shelfrank.queries.serving import ALSO_LIKED_BOOKS_SQL
from tests.support import (
    BOOK_FACTORS,
    CHANGES_DDL,
    INTERACTIONS_DDL,
    LINES_DDL,
    USER_FACTORS,
    assert_rows_close,
    connect_duckdb,
    store,
)

SCHEMAS = {
    "interactions": INTERACTIONS_DDL,
    "interaction_changes": CHANGES_DDL,
    "csv_lines": LINES_DDL,
    "study_users": "user_id long",
    "predictions": f"{INTERACTIONS_DDL}, prediction float, model_path string",
    "user_factors": USER_FACTORS,
    "book_factors": BOOK_FACTORS,
}


def hash_uniform(*parts):
    return (
        int(hashlib.md5(":".join(map(str, (123, *parts))).encode()).hexdigest()[:8], 16)
        / 2**32
    )


def first_ids(n, predicate):
    return list(islice(filter(predicate, count(1)), n))


def make_rating_rows(*triples):
    return [(user, book, 1, rating, 0) for user, book, rating in triples]


def make_change_rows(rows):
    return [(change_id, None, *row) for change_id, row in enumerate(rows)]


def predictions(model_path, *rows):
    return [
        (user, book, 1, rating, 0, prediction, model_path)
        for user, book, rating, prediction in rows
    ]


INT32_OVERFLOW_ID = 2**31
FIRST = (1, 1, 0, 5, None)
REPEATED = (1, 1, 1, 3, 0)
NO_BOOK = (1, None, 2, 0, 1)
NO_USER = (None, 3, 1, 4, 0)
DIRTY_ROWS = [
    FIRST,
    REPEATED,
    REPEATED,
    NO_BOOK,
    NO_USER,
    (2, 1, None, None, 0),
    (INT32_OVERFLOW_ID, 2, 1, 9, 1),
]

SAMPLED, UNLISTED = first_ids(2, lambda user: hash_uniform("sample", user) < 0.25)
(UNSAMPLED,) = first_ids(1, lambda user: hash_uniform("sample", user) >= 0.25)

# A training user, a validation user who is in fold 2, and a test user.
(TRAIN,) = first_ids(1, lambda user: hash_uniform("split", user) < 0.6)
(VAL,) = first_ids(
    1,
    lambda user: 0.6 <= hash_uniform("split", user) < 0.8
    and int(4 * hash_uniform("fold", user)) == 2,
)
(TEST,) = first_ids(1, lambda user: hash_uniform("split", user) >= 0.8)


def get_held_out_users(book):
    return {
        user for user in (TRAIN, VAL, TEST) if hash_uniform("holdout", user, book) < 0.5
    }


WARM, COLD = first_ids(2, lambda book: get_held_out_users(book) == {VAL, TEST})
(VISIBLE,) = first_ids(1, lambda book: not get_held_out_users(book))
TRAINING_ROWS = make_rating_rows((TRAIN, WARM, 4), (TRAIN, WARM, 5), (VAL, VISIBLE, 0))
VALIDATION_ROWS = make_rating_rows((VAL, WARM, 1), (VAL, WARM, 5), (VAL, COLD, 3))
TEST_ROWS = make_rating_rows((TEST, WARM, 4), (TEST, COLD, 2), (TEST, COLD, 2))
SPLIT = [
    *TRAINING_ROWS,
    *VALIDATION_ROWS,
    *TEST_ROWS,
    *make_rating_rows((TRAIN, COLD, None), (None, COLD, 5)),
]

IGNORED = predictions(
    "a", (None, 1, 5, 1.0), (1, 9, None, 1.0), (1, 9, 5, None), (1, 9, 5, float("nan"))
)
SCORED = [
    *predictions("a", (1, 1, 5, 6.0), (1, 1, 5, 4.0), (2, 1, 0, 2.0), (3, 1, 7, 5.0)),
    *predictions("B", (1, 1, 5, 4.0), (2, 1, 0, 0.0), (4, 1, 0, 3.0)),
    *IGNORED,
]

# User 1's predicted scores are 3, 2, 2 and 1; user 2 has a zero factor vector.
MODEL = {
    "user_factors": [(1, [1.0, 1.0]), (2, [0.0, 0.0])],
    "book_factors": [
        (1, [3.0, 0.0]),
        (2, [1.0, 1.0]),
        (3, [0.0, 2.0]),
        (4, [1.0, 0.0]),
    ],
}


def expected_single_book_biases():
    """Return the expected biases for one book rated 5 twice by user 1 and 2 by user 2 (global mean 4)."""
    user1_bias = user2_bias = Fraction(0)
    for _ in range(5):
        book_bias = (2 * (1 - user1_bias) + (-2 - user2_bias)) / 4
        user1_bias = 2 * (1 - book_bias) / 3
        user2_bias = (-2 - book_bias) / 2
    return [
        ("book", 1, 3, float(book_bias)),
        ("user", 1, 2, float(user1_bias)),
        ("user", 2, 1, float(user2_bias)),
    ]


def discounted_gain(*ranks):
    return sum(1 / log(rank + 1) for rank in ranks)


CASES = {
    "union_deliveries": (
        {
            "interactions": [FIRST, FIRST],
            "interaction_changes": make_change_rows([FIRST]) * 2,
            "csv_lines": [
                (n, "a", n, line)
                for n, line in enumerate(["7,7", '"1",+2, 1,5', " ", "x"], 1)
            ],
        },
        [("interactions", *FIRST), ("interaction_changes", *FIRST)] * 2
        + [("csv_lines", 1, 2, None, 5, None), ("csv_lines", *[None] * 5)],
    ),
    "subtract_interactions": (
        {
            "interactions": [FIRST, NO_USER],
            "interaction_changes": make_change_rows(
                [FIRST, NO_USER, REPEATED, NO_BOOK] * 2
            ),
        },
        [REPEATED, NO_BOOK],
    ),
    "collapse_repeated_pairs": (
        {"interactions": DIRTY_ROWS},
        [
            (1, 1, 1, 5, 0, 3),
            (2, 1, None, None, 0, 1),
            (INT32_OVERFLOW_ID, 2, 1, 9, 1, 1),
        ],
    ),
    "listed_user_rows": (
        {"interactions": DIRTY_ROWS, "study_users": [(1,), (1,), (None,), (8,)]},
        DIRTY_ROWS[:4],
    ),
    "sample_listed_users": (
        {
            "interactions": make_rating_rows(
                (SAMPLED, None, 1), (UNLISTED, 1, 1), (UNSAMPLED, 1, 1), (None, 1, 1)
            )
            * 2,
            "study_users": [(SAMPLED,), (SAMPLED,), (UNSAMPLED,), (None,)],
        },
        make_rating_rows((SAMPLED, None, 1)) * 2,
    ),
    "hold_out_listed_users": (
        {
            "interactions": [*SPLIT[:9], NO_USER],
            "study_users": [(VAL,), (VAL,), (None,)],
        },
        [(*row, row in VALIDATION_ROWS) for row in SPLIT[:9]],
    ),
    "interactions_per_user": (
        {"interactions": DIRTY_ROWS},
        [(1, 4, 1, 2, 3, 1), (2, 1, 1, 0, 0, 0), (INT32_OVERFLOW_ID, 1, 1, 1, 1, 1)],
    ),
    "attrition_curve": ({"interactions": DIRTY_ROWS}, [(1, 3, 6, 2), (4, 1, 4, 1)]),
    "rating_matrix_size": ({"interactions": DIRTY_ROWS}, [(7, 3, 3, 3, 1 / 3)]),
    "interaction_quality_report": (
        {"interactions": DIRTY_ROWS},
        [("total", 7), ("conflicting_rating", 3)]
        + [(name, 1) for name in ("bad_rating", "bad_flag", "wide_id", "repeated_row")]
        + [
            (f"null_{name}", 1)
            for name in ("user_id", "book_id", "is_read", "rating", "is_reviewed")
        ],
    ),
    "fold_set_sizes": (
        {"interactions": SPLIT},
        [(2, "train", 3, 2, 2, 3.0), (2, "val", 3, 1, 2, 3.0)]
        + [
            row
            for fold in (0, 1, 3)
            for row in [(fold, "train", 6, 2, 3, 3.0), (fold, "val", 0, 0, 0, None)]
        ]
        + [
            row
            for fold in range(4)
            for row in [(fold, "refit", 6, 2, 3, 3.0), (fold, "test", 3, 1, 2, 8 / 3)]
        ],
    ),
    "cold_start_report": (
        {"interactions": SPLIT},
        [("val", 3, 2, 0, 1, 0, 0), ("test", 3, 0, 1, 0, 2, 1)],
    ),
    # The prediction for the warm-start book is the damped mean (4 + 5) / 3.
    "damped_mean_baseline": (
        {"interactions": SPLIT},
        [("val", 2, 2.0, 2.0, 0.0), ("test", 1, 1.0, 1.0, None)],
    ),
    "bias_baseline": (
        {
            "interactions": make_rating_rows(
                (1, 1, 5), (1, 1, 5), (2, 1, 2), (3, 1, None)
            )
        },
        expected_single_book_biases(),
    ),
    # Twelve validation rows tie at a prediction of 2, so the cold-start book's six rows fall outside the top ten.
    "evaluate_saved_model": (
        {
            "interactions": SPLIT * 6,
            "user_factors": [(VAL, [1.0]), (TRAIN, [1.0])],
            "book_factors": [(WARM, [2.0]), (COLD, [1.0])],
        },
        [("val", 18, 12, sqrt(5), 2.0, 1 - 5 / 4)],
    ),
    "error_by_rating": (
        {"predictions": SCORED},
        [("a", 5, 2, 1, 5.0, 1.0), ("a", 0, 1, 0, 2.0, 2.0), ("a", 7, 1, 0, 5.0, 2.0)]
        + [("B", 5, 1, 0, 4.0, 1.0), ("B", 0, 2, 0, 1.5, sqrt(4.5))],
    ),
    "error_by_user_activity": (
        {
            "predictions": SCORED[:4] + predictions("a", (4, 1, 1, 1.0)) + IGNORED,
            "interactions": make_rating_rows(
                *[(1, None, None)] * 500, *[(2, 1, 1)] * 20, *[(3, 1, 1)] * 19
            ),
        },
        [
            ("a", "500_plus", 1, 2, 1.0, 1.0),
            ("a", "20_to_499", 1, 1, 2.0, 2.0),
            ("a", "under_20", 2, 2, sqrt(2), 1.0),
        ],
    ),
    "compare_models_by_user": (
        {"predictions": SCORED},
        [("B", "a", 2, 2, sqrt(0.5), sqrt(2.5), 1, 0, 1)],
    ),
    # Predictions tie, so book 1 ranks first. It has the lowest rating of the six and is non-relevant only at k=5.
    "ranking_metrics_by_cutoff": (
        {
            "predictions": predictions(
                "a", *((1, book, min(book, 5), 1.0) for book in range(1, 7))
            )
            * 2
            + IGNORED
        },
        [
            (
                "a",
                5,
                0.8,
                (1 / 2 + 2 / 3 + 3 / 4 + 4 / 5) / 5,
                discounted_gain(2, 3, 4, 5) / discounted_gain(1, 2, 3, 4, 5),
            )
        ]
        + [("a", k, 6 / k, 1.0, 1.0) for k in (10, 100, 500)],
    ),
    # User 1's candidates are books 2, 3 and 4; later interactions make 3 and 4 relevant.
    "catalogue_ranking_metrics": (
        {
            **MODEL,
            "interactions": make_rating_rows((1, 1, None)),
            "interaction_changes": make_change_rows(
                make_rating_rows(
                    (1, 1, 5), (1, 3, 0), (1, 3, 1), (1, 4, None), (1, 9, 5), (9, 2, 5)
                )
            ),
        },
        [
            (
                1,
                2 / 500,
                (1 / 2 + 2 / 3) / 2,
                discounted_gain(2, 3) / discounted_gain(1, 2),
            )
        ],
    ),
    "recommend_with_fallback": (
        {
            **MODEL,
            "interactions": make_rating_rows(
                (1, 1, 5), (1, 9, 5), (2, 9, 0), (2, 9, 0), (3, None, 1), (None, 4, 1)
            ),
        },
        [(1, 1, 2, "model"), (1, 2, 3, "model"), (1, 3, 4, "model")]
        + [(2, 1, 1, "popularity"), (3, 1, 9, "popularity"), (3, 2, 1, "popularity")],
    ),
    # Book 1 has interactions from ten users, book 2 from one user, and the other two have none.
    "recommendation_exposure": (
        {
            **MODEL,
            "interactions": make_rating_rows(
                *((user, 1, 5) for user in range(1, 11)),
                *[(1, 2, 0)] * 10,
                (None, 3, 1),
            ),
        },
        [(10, 1, 0, 0), (1, 1, 1, 1), (0, 2, 2, 4)],
    ),
    "also_liked_books": (
        {
            "interactions": make_rating_rows(
                *((user, book, 3 + user) for user in (1, 2) for book in (1, 2, 3))
            )
            * 2
            + make_rating_rows((3, 1, 5), (3, 2, 6), (3, 4, 5), (1, 4, 3), (None, 2, 5))
        },
        [(1, 1, 2, 2, 2 / 3), (1, 2, 3, 2, 2 / 3)]
        + [
            (2, 1, 3, 2, 1.0),
            (2, 2, 1, 2, 2 / 3),
            (3, 1, 2, 2, 1.0),
            (3, 2, 1, 2, 2 / 3),
        ],
    ),
}


@pytest.fixture(scope="module")
def outcomes(spark, tmp_path_factory):
    """Return completed futures keyed by query name. Small jobs finish much faster when run concurrently."""
    root = tmp_path_factory.mktemp("worked")

    def run_query(name):
        for table, rows in CASES[name][0].items():
            store(spark, root / name / f"{table}.parquet", rows, SCHEMAS[table])
        return QUERIES[name](spark, str(root / name)).collect()

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_query, name) for name in CASES}


@pytest.mark.parametrize("name", CASES)
def test_query_matches_hand_computed_result(outcomes, name):
    assert_rows_close(outcomes[name].result(), CASES[name][1])


def test_also_liked_books_matches_duckdb_with_multiple_blocks(spark, tiny_dir):
    likes_df = spark.read.parquet(f"{tiny_dir}/interactions.parquet").where(
        "rating IN (4, 5)"
    )
    expected = connect_duckdb(tiny_dir).sql(ALSO_LIKED_BOOKS_SQL).fetchall()
    assert_rows_close(
        find_cooccurring_items(likes_df, block_size=30).collect(), expected
    )
