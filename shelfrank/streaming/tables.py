"""Streaming queries that keep the interaction tables up to date.

Each job returns its running query. The stored results are independent of batch boundaries, arrival
order and restarts, except that a dictionary assigns user indices in arrival order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.streaming import StreamingQuery

from shelfrank.operators.activity import count_rows_per_id
from shelfrank.operators.merging import CHANGE_ORDER, get_latest_changes
from shelfrank.operators.skew import lookup
from shelfrank.operators.splitting import HoldOut
from shelfrank.plans.maintenance import extend_dictionary
from shelfrank.schema import (
    BOOKS,
    CHANGES_SCHEMA,
    INTERACTION_COLUMNS,
    LINES_SCHEMA,
    TEXT_INTERACTIONS_SCHEMA,
)
from shelfrank.sources.csv_files import parse_csv_lines
from shelfrank.sources.json_files import (
    parse_json_lines,
    get_valid_records,
    get_unreadable_lines,
)
from shelfrank.sources.stages import Stages
from shelfrank.sources.tables import read_table
from shelfrank.sources.versions import KeyedTable, VersionedTable
from shelfrank.streaming.runner import (
    StreamOptions,
    append_to_table,
    for_each_batch,
    read_deduplicated_changes,
    read_stream,
)


def load_csv_lines(
    spark: SparkSession,
    lines_path: str,
    table_path: str,
    pace: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Parse incoming CSV lines and append them, with their ``line_id``, to a Parquet table."""
    return append_to_table(
        parse_csv_lines(read_stream(spark, lines_path, LINES_SCHEMA, pace)),
        table_path,
        pace,
    )


def load_json_lines(
    spark: SparkSession,
    lines_path: str,
    table_path: str,
    quarantine_path: str,
    pace: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Append valid JSON records to a versioned table and quarantine malformed lines in another."""
    table = VersionedTable(spark, table_path)
    quarantine_table = VersionedTable(spark, quarantine_path)

    def write_batch(parsed_df: DataFrame, tag: str) -> None:
        table.append(
            get_valid_records(parsed_df).select("line_id", *INTERACTION_COLUMNS), tag
        )
        quarantine_table.append(
            get_unreadable_lines(parsed_df, "line_id", "file_name", "line_no"), tag
        )

    return for_each_batch(
        parse_json_lines(read_stream(spark, lines_path, LINES_SCHEMA, pace)),
        write_batch,
        table_path,
        pace,
    )


def route_splits(
    spark: SparkSession,
    changes_path: str,
    table_path: str,
    weights: Sequence[float] = HoldOut.weights,
    held_fraction: float = HoldOut.held_fraction,
    seed: int = HoldOut.seed,
    pace: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Append deduplicated changes to a table partitioned by ``split``, assigning the same splits as the batch job."""
    labelled_df = HoldOut(weights, held_fraction, seed).label(
        read_deduplicated_changes(spark, changes_path, pace)
    )
    return append_to_table(labelled_df, table_path, pace, ["split"])


def latest_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table maintained by ``track_latest``: the latest change per user-book pair."""
    return KeyedTable(spark, path, BOOKS.pair, newest_by=CHANGE_ORDER)


def track_latest(
    spark: SparkSession,
    changes_path: str,
    table_path: str,
    pace: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Upsert the latest change for each user-book pair.

    The table orders changes by event time and change id, so the stream needs no state to handle
    late or duplicate changes.
    """
    table = latest_table(spark, table_path)

    def upsert_batch(batch_df: DataFrame, tag: str) -> None:
        table.upsert(get_latest_changes(batch_df), tag)

    return for_each_batch(
        read_stream(spark, changes_path, CHANGES_SCHEMA, pace),
        upsert_batch,
        table_path,
        pace,
    )


def newly_active_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table maintained by ``track_newly_active``: ``n_stored`` and ``n_changes`` per user."""
    return KeyedTable(spark, path, [BOOKS.user])


def track_newly_active(
    spark: SparkSession,
    changes_path: str,
    interactions_path: str,
    table_path: str,
    threshold: int = 20,
    pace: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Track users whose stored row count is below the threshold but reaches it once their changes are added.

    The stored rows are counted once, when the stream first starts.
    """
    table = newly_active_table(spark, table_path)
    stored_counts_df = Stages(spark, f"{table_path}/_start").table(
        "activity",
        lambda: count_rows_per_id(
            read_table(spark, interactions_path, [BOOKS.user]), BOOKS.user
        ),
    )

    def upsert_batch(totals_df: DataFrame, tag: str) -> None:
        users_df = totals_df.join(
            lookup(stored_counts_df, totals_df.select(BOOKS.user), BOOKS.user, "semi"),
            BOOKS.user,
            "left",
        )
        users_df = users_df.select(
            BOOKS.user, coalesce("n_rows", lit(0)).alias("n_stored"), "n_changes"
        )
        is_newly_active = (col("n_stored") < threshold) & (
            col("n_stored") + col("n_changes") >= threshold
        )
        table.upsert(users_df.where(is_newly_active), tag)

    change_counts_df = count_rows_per_id(
        read_deduplicated_changes(spark, changes_path, pace), BOOKS.user
    )
    return for_each_batch(
        change_counts_df.withColumnRenamed("n_rows", "n_changes"),
        upsert_batch,
        table_path,
        pace,
        "update",
    )


def index_users(
    spark: SparkSession,
    interactions_path: str,
    dictionary_path: str,
    pace: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Assign each new string user id the next available index in a versioned dictionary.

    Replaying a batch is idempotent because its users are already in the dictionary.
    """
    dictionary = VersionedTable(spark, dictionary_path)

    def index_batch(users_df: DataFrame, _tag: str) -> None:
        extend_dictionary(dictionary, users_df, BOOKS.user)

    stream_df = read_stream(
        spark, interactions_path, TEXT_INTERACTIONS_SCHEMA, pace
    ).select(BOOKS.user)
    return for_each_batch(stream_df, index_batch, dictionary_path, pace)
