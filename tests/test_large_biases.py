"""Tests for fitting bias tables that are too large to broadcast."""

from collections import defaultdict

from pyspark.sql import functions as F

from shelfrank.operators import least_squares
from shelfrank.operators.baselines import fit_biases
from shelfrank.operators.skew import BROADCAST_BYTES_SETTING
from shelfrank.sources.tables import small_table
from tests.support import (
    RATINGS_DDL,
    assert_rows_close,
    swap_user_and_book,
    make_synthetic_ratings,
    settings,
)


def test_biases_near_broadcast_limit_are_not_broadcast(spark, monkeypatch):
    rows = make_synthetic_ratings(30, 25) + [(0, 0, 5)] * 3
    broadcasts = []
    monkeypatch.setattr(F, "broadcast", broadcasts.append)
    monkeypatch.setattr(least_squares, "broadcast_value", broadcasts.append)
    with settings(spark, {BROADCAST_BYTES_SETTING: "2048"}):
        actual = fit_biases(
            small_table(spark, rows, RATINGS_DDL), iterations=1, damping=2
        ).collect()

    mean, biases, expected = (
        sum(row[2] for row in rows) / len(rows),
        defaultdict(float),
        [],
    )
    for side, triples in (("book", swap_user_and_book(rows)), ("user", rows)):
        residuals = defaultdict(list)
        for key, other_id, rating in triples:
            residuals[key].append(rating - mean - biases[other_id])
        biases = {
            key: sum(values) / (len(values) + 2) for key, values in residuals.items()
        }
        expected += [
            (side, key, len(residuals[key]), bias) for key, bias in biases.items()
        ]
    assert_rows_close(actual, expected)
    assert not broadcasts
