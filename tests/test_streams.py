"""Tests that streaming jobs match batch results across micro-batches, restarts and replays.

The input rows, including the malformed lines, are synthetic test data.
"""

import json
from collections import Counter
from datetime import datetime

import numpy as np
import pytest

from shelfrank import schema
from shelfrank.operators.splitting import HoldOut
from shelfrank.queries import streams
from shelfrank.queries.catalog import served_model
from shelfrank.sources.tables import small_table
from shelfrank.sources.versions import VersionedTable
from shelfrank.streaming import tables
from shelfrank.streaming.runner import StreamOptions, for_each_batch, read_stream
from tests.support import (
    CHANGES_DDL,
    INTERACTIONS_DDL,
    LINES_DDL,
    collect_multiset,
    connect_duckdb,
    store,
)

MONDAY = datetime(2024, 2, 5, 23, 59)
TUESDAY = datetime(2024, 2, 6)
FIRST_BATCH = [
    (1, TUESDAY, 1, 1, 1, 5, 0),
    (2, MONDAY, 2, 1, 1, 3, 0),
    (3, None, 2, 2, 1, 4, 0),
    (4, MONDAY, None, 1, 1, 1, 0),
]
# A duplicate, a late-arriving change, a change with a tied timestamp and a user missing from the model.
SECOND_BATCH = [
    FIRST_BATCH[0],
    (5, MONDAY, 1, 1, 0, 0, 0),
    (6, MONDAY, 2, 1, 1, None, 1),
    (7, MONDAY, 9, 2, 1, 2, 0),
]
USERS = {1: [1.0, 1.0], 2: [2.0, 0.0], 3: [0.5, 1.0]}
BOOKS = {1: [1.0, 2.0], 2: [0.5, 0.0], 3: [1.0, 1.0]}


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes rows, runs a job and replays its last batch to simulate a crash before commit."""

    def run_with_replay(start_query, rows, ddl=CHANGES_DDL):
        input_dir = store(spark, tmp_path / "in", rows, ddl)
        start_query(input_dir).awaitTermination()
        commits_dir = tmp_path / "out" / "_checkpoint" / "commits"
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for path in (
            commits_dir / str(last_batch_id),
            commits_dir / f".{last_batch_id}.crc",
        ):
            path.unlink(missing_ok=True)
        start_query(input_dir).awaitTermination()

    return run_with_replay


def test_csv_lines_are_appended_exactly_once(spark, deliver, out):
    for lines in (
        [(2, "a", 2, "1,2,1,5,0"), (3, "a", 3, " ")],
        [(1, "a", 1, "header"), (4, "a", 4, "1,x")],
    ):
        deliver(
            lambda input_dir: tables.load_csv_lines(spark, input_dir, out),
            lines,
            LINES_DDL,
        )
    assert collect_multiset(spark.read.parquet(out)) == {
        (2, 1, 2, 1, 5, 0): 1,
        (4, 1, None, None, None, None): 1,
    }


def test_json_lines_are_loaded_or_quarantined_exactly_once(
    spark, deliver, out, tmp_path
):
    record = json.dumps({"user_id": "a", "rating": 4})
    quarantine_path = str(tmp_path / "quarantine")
    for lines in (
        [(1, "a", 1, record), (2, "a", 2, "{")],
        [(3, "a", 3, ""), (4, "a", 4, record)],
    ):
        deliver(
            lambda input_dir: tables.load_json_lines(
                spark, input_dir, out, quarantine_path
            ),
            lines,
            LINES_DDL,
        )
    assert collect_multiset(VersionedTable(spark, out).read()) == {
        (line_id, "a", None, None, 4, 0): 1 for line_id in (1, 4)
    }
    assert collect_multiset(VersionedTable(spark, quarantine_path).read()) == {
        (2, "a", 2, "{"): 1
    }


def test_route_splits_matches_batch_split(spark, deliver, out):
    changes = [(n, None, n % 30 or None, n % 7 or None, 1, 5, 0) for n in range(120)]
    for rows in (changes[40:], changes[:60]):
        deliver(lambda input_dir: tables.route_splits(spark, input_dir, out), rows)
    expected_df = HoldOut().label(small_table(spark, changes, CHANGES_DDL))
    assert collect_multiset(spark.read.parquet(out)) == collect_multiset(expected_df)
    assert collect_multiset(spark.read.parquet(f"{out}/split=val")) == collect_multiset(
        expected_df.where("split = 'val'").drop("split")
    )


def test_late_change_does_not_overwrite_newer_record(spark, deliver, out):
    for rows in (FIRST_BATCH, SECOND_BATCH):
        deliver(lambda input_dir: tables.track_latest(spark, input_dir, out), rows)
    assert collect_multiset(tables.latest_table(spark, out).read()) == Counter(
        [FIRST_BATCH[0], FIRST_BATCH[2], *SECOND_BATCH[2:]]
    )


def test_users_become_active_when_deduplicated_count_reaches_threshold(
    spark, deliver, out, tmp_path
):
    history_path = store(
        spark,
        tmp_path / "stored",
        [(user, 1, 1, 5, 0) for user in (2, 9, 9, 9)],
        INTERACTIONS_DDL,
    )
    for rows, expected in ((FIRST_BATCH, (2, 1, 2)), (SECOND_BATCH, (2, 1, 3))):
        deliver(
            lambda input_dir: tables.track_newly_active(
                spark, input_dir, history_path, out, threshold=3
            ),
            rows,
        )
        assert tables.newly_active_table(spark, out).read().collect() == [expected]


def test_user_indexes_are_stable_and_contiguous(spark, deliver, out):
    for users in (["b", "", "b", None], ["B", "b", "a"]):
        rows = [(user, "1", 1, 5, 0) for user in users]
        deliver(
            lambda input_dir: tables.index_users(spark, input_dir, out),
            rows,
            INTERACTIONS_DDL.replace("long", "string"),
        )
    assert sorted(VersionedTable(spark, out).read().collect()) == [
        ("", 0),
        ("B", 2),
        ("a", 3),
        ("b", 1),
    ]


def test_processing_time_trigger_runs_until_stopped_and_preserves_session_conf(
    spark, out, tmp_path
):
    input_dir = store(spark, tmp_path / "in", FIRST_BATCH, CHANGES_DDL)
    original_conf = spark.conf.getAll
    query = tables.track_latest(
        spark, input_dir, out, StreamOptions("100 milliseconds", files_per_batch=1)
    )
    try:
        store(spark, input_dir, SECOND_BATCH, CHANGES_DDL)
        query.processAllAvailable()
        assert query.isActive and spark.conf.getAll == original_conf
    finally:
        query.stop()
    assert tables.latest_table(spark, out).read().count() == 4


def test_most_duplicates_are_dropped_before_state_store(spark, out, tmp_path):
    query = tables.route_splits(
        spark, store(spark, tmp_path / "in", FIRST_BATCH[:1] * 30_000, CHANGES_DDL), out
    )
    query.awaitTermination()
    state_metrics = query.lastProgress.stateOperators[0].customMetrics
    assert (
        state_metrics["numDroppedDuplicateRows"] < 10
        and "rocksdbGetCount" in state_metrics
    )
    assert spark.read.parquet(out).count() == 1


def test_batch_tag_includes_query_id(spark, out, tmp_path):
    tags = []
    changes_df = read_stream(
        spark,
        store(spark, tmp_path / "in", FIRST_BATCH, CHANGES_DDL),
        schema.CHANGES_SCHEMA,
        StreamOptions(),
    )
    query = for_each_batch(
        changes_df, lambda _, tag: tags.append(tag), out, StreamOptions()
    )
    query.awaitTermination()
    assert tags == [f"{query.id}-0"]


def test_stream_user_dictionary_indexes_all_users(spark, any_dir):
    users, indexes = zip(*streams.stream_user_dictionary(spark, any_dir).collect())
    expected = connect_duckdb(any_dir).sql(
        "SELECT DISTINCT user_id FROM genre_interactions WHERE user_id IS NOT NULL"
    )
    assert sorted(users) == sorted(user for (user,) in expected.fetchall())
    assert sorted(indexes) == list(range(len(users)))


def test_model_refresh_updates_only_affected_ids(spark, tiny_dir):
    before = {
        row[:2]: row.features
        for row in served_model(spark, tiny_dir).by_side().collect()
    }
    after = {
        row[:2]: row.features
        for row in streams.stream_model_refresh(spark, tiny_dir).collect()
    }
    pairs = (
        connect_duckdb(tiny_dir)
        .sql("SELECT user_id, book_id FROM interaction_changes")
        .fetchall()
    )
    affected_keys = {key for pair in pairs for key in zip(("user", "book"), pair)}
    assert before.keys() < after.keys()
    assert (
        set() < {key for key in after if after[key] != before.get(key)} <= affected_keys
    )
