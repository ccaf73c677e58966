"""Tests for scratch storage, versioned tables, persisted stages and table maintenance jobs."""

import os
from collections import Counter
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit, raise_error

from shelfrank.concurrency import map_concurrently
from shelfrank.plans import ingest, maintenance
from shelfrank.sources.scratch import materialize, scratch_scope, get_checkpoint_folder
from shelfrank.sources.tables import read_table, small_table
from shelfrank.sources.versions import KeyedTable, VersionedTable
from tests.support import (
    CHANGES_DDL,
    INTERACTIONS_DDL,
    RATINGS_DDL,
    collect_multiset,
    store,
)


def make_stub_session(master, checkpoint_dir):
    """Create a stub SparkSession with a different startup config from the shared test session."""
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def inject_failure(df):
    return df.where(raise_error("stopped").isNull())


def test_scratch_uses_configured_checkpoint_dir():
    assert (
        get_checkpoint_folder(make_stub_session("yarn", "hdfs:///shared"))
        == "hdfs:///shared"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(make_stub_session("yarn", None))


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_dfs = map_concurrently(
            spark, lambda size: materialize(spark.range(size)), [1, 2]
        )
        files = [
            Path(uri.removeprefix("file://"))
            for df in scoped_dfs
            for uri in df.inputFiles()
        ]
        assert files and all(map(os.path.exists, files))
    assert not any(map(os.path.exists, files))
    assert outer_df.count() == 3


def test_read_table_fails_fast_on_missing_column(spark, tmp_path):
    with pytest.raises(ValueError, match="is_read"):
        read_table(
            spark,
            store(spark, tmp_path, [(1, 1, 5)], RATINGS_DDL),
            ["user_id", "is_read"],
        )


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.replace(spark.range(3))
    snapshot_df = table.read()
    with pytest.raises(Exception, match="stopped"):
        table.replace(inject_failure(spark.range(9)))
    assert table.read().count() == 3

    table.replace(table.read().where("id > 0"))
    assert (snapshot_df.count(), table.read().count()) == (3, 2)
    assert table.superseded() == [f"{tmp_path}/version=0", f"{tmp_path}/version=1"]


def test_tagged_append_is_idempotent(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    for tag in ("batch-0", "batch-1", "batch-1"):
        table.append(spark.range(2), tag)
    assert collect_multiset(table.read()) == {(0,): 2, (1,): 2}


def test_upsert_compaction_preserves_data(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    for step in range(11):
        table.upsert(small_table(spark, [(step % 4, -step)], "key int, value int"))
    assert table.superseded()
    assert dict(table.read().collect()) == {0: -8, 1: -9, 2: -10, 3: -7}


def test_index_table_rejects_incomplete_output_without_deleting_it(spark, tmp_path):
    source = store(spark, tmp_path / "in", [(7, 9, 5), (3, 9, 4)], RATINGS_DDL)
    (tmp_path / "stopped" / "_temporary").mkdir(parents=True)
    with pytest.raises(FileExistsError):
        ingest.index_table(spark, source, str(tmp_path / "stopped"))
    assert (tmp_path / "stopped" / "_temporary").exists()
    assert set(
        collect_multiset(ingest.index_table(spark, source, str(tmp_path / "out")))
    ) == {(7, 9, 5, 1, 0), (3, 9, 4, 0, 0)}


def test_extend_dictionaries_preserves_existing_indexes(spark, tmp_path):
    path = str(tmp_path / "dictionaries")
    maintenance.extend_dictionaries(
        spark,
        store(spark, tmp_path / "old", [(7, 9, 5), (5, None, 1)], RATINGS_DDL),
        path,
    )
    new_ratings_path = store(
        spark,
        tmp_path / "new",
        [(6, 9, 5), (1, 9, 1), (7, 9, 1), (None, 9, 1)],
        RATINGS_DDL,
    )
    extended_df = maintenance.extend_dictionaries(spark, new_ratings_path, path)
    assert sorted(collect_multiset(extended_df)) == [
        ("book_id", 9, 0, False),
        ("user_id", 1, 2, True),
        ("user_id", 5, 0, False),
        ("user_id", 6, 3, True),
        ("user_id", 7, 1, False),
    ]
    rerun_df = maintenance.extend_dictionaries(spark, new_ratings_path, path)
    assert collect_multiset(rerun_df) == collect_multiset(
        extended_df.withColumn("is_new", lit(False))
    )


def test_merge_ignores_duplicate_and_stale_changes(spark, tmp_path):
    initial_rows = [
        (1, 1, 1, 2, 0),
        (1, 1, 1, 3, 0),
        (2, 1, 1, 4, 0),
        (2, 1, 1, 4, 0),
        (None, 1, 0, 0, 0),
    ]
    initial_path = store(spark, tmp_path / "initial", initial_rows, INTERACTIONS_DDL)
    newer_path = store(
        spark,
        tmp_path / "newer",
        [(1, datetime(2024, 2, 2), 1, 1, 1, None, 1)],
        CHANGES_DDL,
    )
    late_path = store(
        spark,
        tmp_path / "late",
        [(2, datetime(2024, 2, 1), 1, 1, 0, 1, 0)],
        CHANGES_DDL,
    )
    expected = Counter(
        [(1, 1, 1, None, 1, 1), *((*row, None) for row in initial_rows[2:])]
    )
    for changes_path in (newer_path, newer_path, late_path):
        merged_df = maintenance.merge_changes(
            spark, changes_path, str(tmp_path / "table"), initial_path
        )
        assert collect_multiset(merged_df.drop("changed_at")) == expected
