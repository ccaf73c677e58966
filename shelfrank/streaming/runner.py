"""Shared streaming utilities: file source, trigger, state store configuration and replayable micro-batches.

Each job stores its checkpoint in ``_checkpoint`` inside its output folder, so the two stay in sync.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from shelfrank.schema import CHANGES_SCHEMA
from shelfrank.sources.folders import Location
from shelfrank.sources.scratch import scratch_scope

# State never expires because late-arriving changes must not be dropped. RocksDB keeps it off-heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_starting = threading.Lock()


@dataclass(frozen=True)
class StreamOptions:
    """Trigger and rate limit options for a stream.

    With an ``interval`` such as '5 minutes' it runs until stopped; without one it processes the
    available data and stops. ``files_per_batch`` limits the size of a micro-batch.
    """

    interval: str | None = None
    files_per_batch: int = 1000


def read_stream(
    spark: SparkSession, path: str, schema: StructType, options: StreamOptions
) -> DataFrame:
    """Stream the Parquet files arriving in a folder, or a single Parquet file."""
    location = Location(spark, path)
    if location.file_system.isFile(location.hadoop_path):
        # The file source requires a folder or a glob, so use a glob that matches only this file.
        folder, separator, file_name = path.rpartition("/")
        path = f"{folder}{separator}{{{file_name}}}"
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", options.files_per_batch)
        .parquet(path)
    )


def read_deduplicated_changes(
    spark: SparkSession, path: str, options: StreamOptions
) -> DataFrame:
    """Stream the change feed, deduplicating by ``change_id`` no matter how late duplicates arrive."""
    # Streaming dropDuplicates has no map-side step, so deduplicate locally first to avoid skew from repeated rows.
    pre_deduplicated_df = read_stream(spark, path, CHANGES_SCHEMA, options).mapInArrow(
        _deduplicate_within_batches, CHANGES_SCHEMA
    )
    return pre_deduplicated_df.dropDuplicates(["change_id"])


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.schema.names, use_threads=False
        ).aggregate([]).to_batches()


def append_to_table(
    df: DataFrame, path: str, options: StreamOptions, partition_by: Sequence[str] = ()
) -> StreamingQuery:
    """Append a stream to a Parquet table exactly once. Read from ``path`` to see only committed batches."""
    return _start_query(
        df,
        df.writeStream.format("parquet")
        .partitionBy(*partition_by)
        .option("path", path),
        path,
        options,
    )


def for_each_batch(
    df: DataFrame,
    handler: Callable[[DataFrame, str], None],
    path: str,
    options: StreamOptions,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``handler(batch_df, tag)`` for each micro-batch. A batch replayed after a restart has the same tag."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        tag = (
            f"{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id}"
        )
        batch_df.persist()
        try:
            # State is committed only if the whole batch is computed, so force that even if the handler skips it.
            batch_df.count()
            with scratch_scope(spark):
                handler(batch_df, tag)
        finally:
            batch_df.unpersist()

    return _start_query(
        df,
        df.writeStream.outputMode(output_mode).foreachBatch(process_batch),
        path,
        options,
    )


def _start_query(
    df: DataFrame, writer: DataStreamWriter, path: str, options: StreamOptions
) -> StreamingQuery:
    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    with _temporary_conf_defaults(df.sparkSession, _STATE_STORE_DEFAULTS):
        return (
            writer.option("checkpointLocation", f"{path}/_checkpoint")
            .trigger(**trigger)
            .start()
        )


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` not already set on the session, so a query can copy them at startup."""
    with _starting:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
