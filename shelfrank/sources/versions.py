"""Versioned Parquet tables with atomic commits.

Each write goes to its own ``version=N`` folder and is committed only once its marker exists in
``_versions``. Interrupted writes are therefore invisible, and readers of earlier versions are
unaffected. A table supports only one writer at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from shelfrank.sources.folders import Location

_FULL, _ADDED = "full", "added"
_VERSION = "version"
_MIN_ADDITIONS_TO_MERGE = 8


class _Version(NamedTuple):
    number: int
    kind: str
    tag: str


class VersionedTable:
    """A table consisting of its latest full version and the deltas appended since.

    A write may have a ``tag``, such as a streaming batch id. Another write with the same tag
    is a no-op, which makes batch replays idempotent.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._root = Location(spark, path)

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return bool(self._history())

    def has_tag(self, tag: str) -> bool:
        """Return whether a version with this tag has been committed."""
        return bool(tag) and any(version.tag == tag for version in self._history())

    def last_tag(self) -> str:
        """Return the latest commit's tag, or an empty string if it is untagged or there are no commits."""
        history = self._history()
        return history[-1].tag if history else ""

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes don't change the returned DataFrame."""
        return self._scan(self._live()).drop(_VERSION)

    def replace(self, df: DataFrame, tag: str = "") -> None:
        """Replace the table's contents with ``df``, which may be derived from this table."""
        self._write(df, _FULL, tag)

    def append(self, df: DataFrame, tag: str = "") -> None:
        """Append ``df`` without rewriting existing data."""
        self._write(df, _ADDED, tag)

    def superseded(self) -> list[str]:
        """List the folders older than the latest full version, committed or not, for a retention job to delete."""
        base_version_number = self._live()[0].number
        return [
            self._folder(number).path
            for number in self._begun()
            if number < base_version_number
        ]

    def _begun(self) -> list[int]:
        """List the numbers of all version folders, committed or not."""
        prefix = f"{_VERSION}="
        return sorted(
            int(name.removeprefix(prefix))
            for name in self._root.names()
            if name.startswith(prefix)
        )

    def _history(self) -> list[_Version]:
        markers = (name.split("-", 2) for name in (self._root / "_versions").names())
        return sorted(_Version(int(number), kind, tag) for number, kind, tag in markers)

    def _live(self) -> list[_Version]:
        history = self._history()
        if not history:
            raise FileNotFoundError(f"no finished write at {self._root.path}")
        last_full_index = max(
            (i for i, version in enumerate(history) if version.kind == _FULL), default=0
        )
        return history[last_full_index:]

    def _folder(self, number: int) -> Location:
        return self._root / f"{_VERSION}={number}"

    def _scan(self, versions: list[_Version]) -> DataFrame:
        folders = [self._folder(version.number).path for version in versions]
        return self._spark.read.option("basePath", self._root.path).parquet(*folders)

    def _write(self, df: DataFrame, kind: str, tag: str) -> None:
        if _VERSION in df.columns:
            raise ValueError(
                f"a versioned table can't have a column named {_VERSION!r}"
            )
        if self.has_tag(tag):
            return
        number = max(self._begun(), default=-1) + 1
        df.write.parquet(self._folder(number).path)
        (self._root / "_versions" / f"{number}-{kind}-{tag}").create_marker()


class KeyedTable(VersionedTable):
    """A merge-on-read versioned table with one current row per key.

    The current row is the one with the greatest ``newest_by`` values; by default, the one written
    last. Upserts are stored as deltas and deduplicated by key at read time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        newest_by: Sequence[str] = (_VERSION,),
    ):
        super().__init__(spark, path)
        self._key = key
        self._newest_by = newest_by

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Return the latest row for each key. ``key_filter`` may drop keys before deduplication."""
        base, *deltas = self._live()
        if not deltas:
            return key_filter(self._scan([base])).drop(_VERSION)
        if _VERSION not in self._newest_by:
            return self._current(key_filter(self._scan([base, *deltas])))
        # Deltas always override the base here, so an anti join avoids a full shuffle when they are small.
        base_df = key_filter(self._scan([base])).drop(_VERSION)
        delta_df = self._current(key_filter(self._scan(deltas)))
        return base_df.join(
            delta_df,
            [base_df[name].eqNullSafe(delta_df[name]) for name in self._key],
            "anti",
        ).unionByName(delta_df)

    def upsert(self, df: DataFrame, tag: str = "") -> None:
        """Upsert ``df``, which must have at most one row per key.

        The table is compacted only when the deltas have outgrown its latest full version, so
        the total cost of upserts stays proportional to the number of rows upserted.
        """
        self.append(df, tag)
        base, *deltas = (self._folder(version.number) for version in self._live())
        if (
            len(deltas) >= _MIN_ADDITIONS_TO_MERGE
            and sum(map(Location.size, deltas)) >= base.size()
        ):
            self.replace(self.read())

    def _current(self, df: DataFrame) -> DataFrame:
        value_columns = [
            name
            for name in df.columns
            if name not in (*self._key, *self._newest_by, _VERSION)
        ]
        latest_df = df.groupBy(*self._key).agg(
            F.max(struct(*self._newest_by, *value_columns)).alias("_newest")
        )
        return latest_df.select(*self._key, "_newest.*").select(
            *df.drop(_VERSION).columns
        )
