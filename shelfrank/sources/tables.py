"""Read and write Parquet tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfrank.schema import require_columns
from shelfrank.sources.folders import Location
from shelfrank.sources.scratch import scratch_scope


def read_table(
    spark: SparkSession, path: str, required_columns: Iterable[str] = ()
) -> DataFrame:
    """Read a table with its stored schema, failing fast if a required column is missing.

    Passing an explicit schema to the reader would silently fill a missing column with nulls.
    """
    return require_columns(spark.read.parquet(path), required_columns)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains data, ignoring temporary files left by an interrupted write."""
    return any(
        not name.startswith(("_", ".")) for name in Location(spark, path).names()
    )


def replace_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at ``path`` and read it back.

    Output is partitioned by the ``partition_by`` columns, so each partition can be read independently.
    """
    writer = df.write.option("partitionOverwriteMode", "static").partitionBy(
        *partition_by
    )
    writer.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def create_table(
    spark: SparkSession, path: str, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Return the table at ``path``, building and writing it only if the path doesn't exist."""
    if not Location(spark, path).exists():
        with scratch_scope(spark):
            build_fn().write.parquet(path, mode="ignore")
    elif not table_exists(spark, path):
        raise FileExistsError(
            f"{path} exists but holds no table; was an earlier run stopped while writing it?"
        )
    return read_table(spark, path)


def small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from a few Python tuples, such as one per grid point, without running a Spark job."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
