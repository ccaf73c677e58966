"""Incrementally update the id dictionaries, the interactions table and the run history.

Each job is idempotent and safe to interrupt at any point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfrank.concurrency import map_concurrently
from shelfrank.operators.indexing import (
    index_new_keys,
    index_column_name,
    build_key_dictionary,
    next_index,
)
from shelfrank.operators.merging import apply_changes, union_with_label
from shelfrank.operators.selection import history_records
from shelfrank.schema import BOOKS, CHANGES_SCHEMA, INTERACTION_COLUMNS, filter_not_null
from shelfrank.sources.history import append_history
from shelfrank.sources.scratch import scratch_scope
from shelfrank.sources.tables import read_table
from shelfrank.sources.versions import VersionedTable


def extend_dictionary(table: VersionedTable, df: DataFrame, key: str) -> int:
    """Append the new keys in ``df`` to a dictionary table and return their starting index."""
    with scratch_scope(df.sparkSession):
        if not table.exists():
            table.replace(build_key_dictionary(df, key))
            return 0
        existing_entries = table.read()
        start_index = next_index(existing_entries, key)
        new_entries = index_new_keys(existing_entries, df, key, start_index)
        if not new_entries.isEmpty():
            table.append(new_entries)
        return start_index


def extend_dictionaries(
    spark: SparkSession, input_path: str, dictionary_path: str
) -> DataFrame:
    """Assign the next available indexes to new user and book ids, preserving existing indexes.

    The first run creates the dictionaries. Returns both, with ``is_new`` flagging entries added by this run.
    """
    input_df = read_table(spark, input_path, BOOKS.pair)

    def extend_for_key(key: str) -> DataFrame:
        table = VersionedTable(spark, f"{dictionary_path}/{key}")
        first_new_index = extend_dictionary(table, input_df, key)
        entries = (
            table.read()
            .select(key, index_column_name(key))
            .toDF("key_value", "key_index")
        )
        return entries.withColumn("is_new", col("key_index") >= first_new_index)

    return union_with_label(
        dict(zip(BOOKS.pair, map_concurrently(spark, extend_for_key, BOOKS.pair))),
        "key_column",
    )


def merge_changes(
    spark: SparkSession,
    changes_path: str,
    table_path: str,
    initial_path: str | None = None,
) -> DataFrame:
    """Upsert interactions into a versioned table, applying the latest change for each user-book pair.

    If the table doesn't exist, it is initialised from the interactions at ``initial_path``. Readers
    see the previous version until the merge completes. Returns the merged table.
    """
    changes = read_table(spark, changes_path, CHANGES_SCHEMA.names)
    table = VersionedTable(spark, table_path)
    if initial_path and not table.exists():
        table.replace(read_table(spark, initial_path, INTERACTION_COLUMNS))
    with scratch_scope(spark):
        table.replace(apply_changes(table.read(), changes))
    return table.read()


def log_runs(
    spark: SparkSession, runs_path: str, trials_path: str, history_path: str
) -> DataFrame:
    """Append a history record for each completed run that isn't logged yet, and return the full history."""
    completed_runs = filter_not_null(
        read_table(spark, runs_path, ["run_id", "test_score"]), "test_score"
    )
    return append_history(
        history_records(completed_runs, read_table(spark, trials_path, ["run_id"])),
        history_path,
    )
