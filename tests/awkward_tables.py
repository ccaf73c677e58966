"""A small edge-case version of every table. All data is synthetic.

A third of the interactions are duplicates of one row, and another user and another book are hot keys.
Every nullable column contains some nulls, and scores and vectors have many ties.
"""

import json
import random
from datetime import datetime, timedelta

from tests.support import CHANGES_DDL, INTERACTIONS_DDL, LINES_DDL, store

USERS = [*range(1, 30), -4, 2**31, 2**32 + 1]
BOOKS = [*range(1, 90), 0, 2**32 + 1]
TEXT_IDS = [
    "",
    " ",
    "10",
    "9",
    "09",
    "a",
    "A",
    "a ",
    "a,b",
    'say "hi"',
    "Zoë",
    "Zoë",
    "ｒ",
    "📚",
]

CSV_EDGE_CASES = [
    "",
    "   ",
    "\t",
    ",,,,",
    "1,2",
    "1;2;1;5;0",
    '"1","2","","+5","005"',
    '1,2,1,"4,5",0',
    '1,2,1,5,0,"a, ""b"", c"',
    "1,2,True, 5,5.0",
    "9223372036854775807,9223372036854775808,2147483647,2147483648,-2147483648",
    "#1,2,1,٥,-",
    "user_id,book_id,is_read,rating,is_reviewed",
]
JSON_EDGE_CASES = [
    "",
    "{}",
    "null",
    "not json",
    '[{"user_id": "a"}]',
    '{"user_id": "a", "book_id": "1"} trailing',
    '{"user_id": "a"}{"user_id": "b"}',
    '{"user_id": "a", "book_id": "cut of',
    '  {"book_id": 7, "user_id": 12, "rating": 3.0, "is_read": 1} ',
    '{"user_id": true, "book_id": 1.5, "rating": "4", "is_read": "true", "review_text_incomplete": 7}',
    '{"user_id": "a", "book_id": "b", "rating": 2147483648, "extra": {"rating": 1, "user_id": "c"}}',
]


def write_edge_case_tables(spark, output_dir):
    rng = random.Random(7)

    def maybe_null(value):
        return None if rng.random() < 0.04 else value

    def make_interaction(users=USERS, books=BOOKS):
        user = users[1] if rng.random() < 0.4 else rng.choice(users)
        book = books[1] if rng.random() < 0.3 else rng.choice(books)
        flags = [0, 0, 1, 1, 2]
        ratings = [-1, 0, 0, 0, 1, 2, 3, 4, 5, 5, 8]
        return tuple(
            map(
                maybe_null,
                (user, book, rng.choice(flags), rng.choice(ratings), rng.choice(flags)),
            )
        )

    def make_line_rows(texts, file_headers=None):
        files = {"a": texts[:150], "b": texts[150:], "c": []}
        lines = [
            (name, line_no, text)
            for name, body in files.items()
            for line_no, text in enumerate(
                [file_headers[name], *body] if file_headers else body, 1
            )
        ]
        return [(10 * line_id, *line) for line_id, line in enumerate(lines)][::-1]

    def make_json_line():
        fields = ("user_id", "book_id", "is_read", "rating", "review_text_incomplete")
        user, book, is_read, rating, _ = make_interaction(TEXT_IDS, TEXT_IDS)
        return json.dumps(
            dict(
                zip(
                    fields,
                    (user, book, bool(is_read), rating, rng.choice(["", " ", None])),
                )
            )
        )

    def make_factors(ids):
        rows = [
            (key, [rng.choice([0, 0, 0.25, 0.5, 1.0]) for _ in range(10)])
            for key in ids[3:-5]
        ]
        return [
            *rows,
            (ids[0], [0.0] * 10),
            (ids[1], rows[0][1]),
            (ids[-1], rows[0][1]),
        ]

    def make_score():
        return rng.choice(
            [None, float("nan"), float("inf"), *(step / 4 for step in range(24))]
        )

    changes = [
        (
            change_id,
            maybe_null(datetime(2024, 2, 1) + timedelta(hours=8 * rng.randrange(9))),
            *row,
        )
        for change_id, row in enumerate(
            make_interaction([*USERS, 77, 78], [*BOOKS, 500]) for _ in range(600)
        )
    ]
    csv_lines = [
        ",".join("" if x is None else str(x) for x in make_interaction())
        for _ in range(200)
    ]
    headers = {
        "a": CSV_EDGE_CASES[-1],
        "b": "1,2,1,5,0",
        "c": "user_id,book_id,is_read,rating,is_review",
    }
    metrics = [
        "rmse",
        "mae",
        "r2",
        "precisionAt",
        "meanAveragePrecision",
        "ndcgAt",
        "RMSE",
        None,
    ]
    trials = [
        (run, config, 5 + config // 2, 0.5 ** (config % 2), fold, make_score())
        for run in range(1, 18)
        for config in range(4)
        for fold in range(run % 3)
    ]
    tables = {
        "interactions": (
            [make_interaction() for _ in range(1100)] + [(5, 7, 1, 5, 0)] * 550,
            INTERACTIONS_DDL,
        ),
        "genre_interactions": (
            [make_interaction(TEXT_IDS, TEXT_IDS) for _ in range(300)]
            + [(None, "!", 1, 1, 1), ("!", None, 1, 1, 1)],
            INTERACTIONS_DDL.replace("long", "string"),
        ),
        "interaction_changes": (changes + changes[::7], CHANGES_DDL),
        "study_users": (
            [(user,) for user in [*USERS[:20], 2, 2, None, 999]],
            "user_id long",
        ),
        "predictions": (
            [
                (*make_interaction(), make_score(), rng.choice(["m/a", "m/B", "m/c"]))
                for _ in range(1500)
            ],
            f"{INTERACTIONS_DDL}, prediction float, model_path string",
        ),
        "user_factors": (
            make_factors([*USERS, 999]),
            "user_id long, features array<float>",
        ),
        "book_factors": (make_factors(BOOKS), "book_id long, features array<float>"),
        "csv_lines": (make_line_rows(csv_lines + CSV_EDGE_CASES, headers), LINES_DDL),
        "json_lines": (
            make_line_rows(JSON_EDGE_CASES + [make_json_line() for _ in range(200)]),
            LINES_DDL,
        ),
        "tuning_runs": (
            [
                (
                    run,
                    "m",
                    "d",
                    metrics[run % 8],
                    10,
                    None if run == 4 else run / 32,
                    run / 8,
                )
                for run in range(16)
            ],
            "run_id long, model_path string, data_path string, metric string, top_k int,"
            " test_score double, elapsed_seconds double",
        ),
        "tuning_trials": (
            trials + trials[::3],
            "run_id long, config_no int, als_rank int, reg_param double, fold_no int, score double",
        ),
    }
    for name, (rows, schema) in tables.items():
        store(spark, output_dir / f"{name}.parquet", rows[::2], schema)
        store(spark, output_dir / f"{name}.parquet", rows[1::2], schema)
    return str(output_dir)
