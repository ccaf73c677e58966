"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names.

A written table cuts lineage, survives the loss of any executor, prunes by column and has a size
that can be checked before a join. Every folder made here has a fresh random name, and only such
folders are ever removed: at the end of their scope, or else when the application ends.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from shelfrank.sources.folders import Location

_SMALL_ROW_GROUPS = {
    "parquet.block.size": 8 * 2**20,
    "parquet.page.size.row.check.min": 1,
}
_NO_DICTIONARY_ENCODING = {"parquet.enable.dictionary": False}
_ZSTD_COMPRESSION = {"compression": "zstd"}
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope: ContextVar[Location | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfrank-"))
    return sc.getCheckpointDir()


def _create_unique_folder(spark: SparkSession) -> Location:
    parent = _scope.get() or Location(spark, get_checkpoint_folder(spark))
    folder = parent / f"shelfrank-{uuid.uuid4().hex}"
    folder.file_system.mkdirs(folder.hadoop_path)
    return folder


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty shared folder that is deleted when the current scope or the application ends."""
    folder = _create_unique_folder(spark)
    if _scope.get() is None:
        folder.file_system.deleteOnExit(folder.hadoop_path)
    return folder.path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created inside the block on exit.

    Use for work that writes its results elsewhere before exiting, such as a streaming micro-batch.
    """
    folder = _create_unique_folder(spark)
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.file_system.delete(folder.hadoop_path, True)


def materialize(
    rows: DataFrame,
    wide_rows: bool = False,
    hashes: bool = False,
    compact: bool = False,
) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, so it is computed only once.

    ``wide_rows`` uses small row groups to limit reader memory when rows can be megabytes each.
    ``hashes`` disables dictionary encoding, since hash values rarely repeat.
    ``compact`` uses zstd compression to keep the table small when its ids outgrow dictionary encoding.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    options = (_SMALL_ROW_GROUPS if wide_rows else {}) | (
        _NO_DICTIONARY_ENCODING if hashes else {}
    )
    rows.write.options(**options, **(_ZSTD_COMPRESSION if compact else {})).parquet(
        path
    )
    return spark.read.schema(rows.schema).parquet(path)


def materialize_scoped(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_fn`` and delete any intermediate scratch tables it created."""
    return _write_scoped(spark, build_fn, f"{create_scratch_folder(spark)}/rows")


def _write_scoped(
    spark: SparkSession,
    build_fn: Callable[[], DataFrame],
    path: str,
    wide_rows: bool = False,
) -> DataFrame:
    with scratch_scope(spark):
        df = build_fn()
        df.write.options(**(_SMALL_ROW_GROUPS if wide_rows else {})).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class RollingTable:
    """Scratch storage for iterative jobs. Retains the latest ``keep`` tables and deletes them all on exit."""

    def __init__(self, spark: SparkSession, keep: int = 1):
        self._spark, self._keep = spark, keep
        self._folders: list[Location] = []

    def __enter__(self) -> RollingTable:
        return self

    def __exit__(self, *_: object) -> None:
        self._shrink(0)

    def store(self, rows: DataFrame, wide_rows: bool = False) -> DataFrame:
        """Materialize ``rows``, which may be derived from the table that this call evicts."""
        return self.advance(lambda: rows, wide_rows)

    def advance(
        self, build_fn: Callable[[], DataFrame], wide_rows: bool = False
    ) -> DataFrame:
        """Materialize an iteration that needs its own scratch tables, as ``materialize_scoped`` does."""
        self._folders.append(_create_unique_folder(self._spark))
        materialized_df = _write_scoped(
            self._spark, build_fn, (self._folders[-1] / "rows").path, wide_rows
        )
        self._shrink(self._keep)
        return materialized_df

    def _shrink(self, max_tables: int) -> None:
        while len(self._folders) > max_tables:
            oldest = self._folders.pop(0)
            oldest.file_system.delete(oldest.hadoop_path, True)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete each query's shuffle files when it ends instead of waiting for garbage collection.

    If a job materializes each step's result, it then needs only enough disk for its largest step.
    """
    with session_setting(spark, _SHUFFLE_CLEANUP_SETTING, "true"):
        yield


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark setting, restoring the previous value on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)
