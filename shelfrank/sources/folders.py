"""Path utilities for the session's configured file system (HDFS, object store or local)."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or folder path. Reads only metadata (names and sizes), never table data."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def hadoop_path(self) -> JavaObject:
        """The path as a Hadoop ``Path`` object."""
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def file_system(self) -> JavaObject:
        """The Hadoop ``FileSystem`` for the path."""
        return self.hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether a file or folder exists at the path."""
        return self.file_system.exists(self.hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries, or an empty list if the folder is missing."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self.file_system.listStatus(self.hadoop_path)
        )

    def size(self) -> int:
        """Return the total size in bytes, including subfolders."""
        return self.file_system.getContentSummary(self.hadoop_path).getLength()

    def create_marker(self) -> None:
        """Create an empty marker file, failing if it already exists."""
        self.file_system.create(self.hadoop_path, False).close()
