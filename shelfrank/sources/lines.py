"""Convert between text files and tables of numbered lines.

Raw input files are often archived as a Parquet table with one row per line: ``line_id`` (increasing in
file order), ``file_name``, ``line_no`` (starting at 1 in each file) and ``raw_line``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, monotonically_increasing_id, when

from shelfrank.schema import LINES_SCHEMA, conform_to_schema
from shelfrank.sources.scratch import materialize
from shelfrank.sources.tables import read_table

# Sorting by these columns puts the rows of ``scan_text`` in file order.
FILE_ORDER = ("_file", "_offset", "_sequence")


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into ``raw_line`` rows, with ``file_name``, ``_source`` and the ``FILE_ORDER`` columns.

    Part files in a ``file_name=...`` partition, as written by ``restore_files``, are treated as one source.
    """
    text_df = spark.read.text(path)
    is_restored = "file_name" in text_df.columns
    return text_df.selectExpr(
        "_metadata.file_path AS _file",
        "_metadata.file_block_start AS _offset",
        "monotonically_increasing_id() AS _sequence",
        f"string({'file_name' if is_restored else '_metadata.file_path'}) AS _source",
        f"string({'file_name' if is_restored else '_metadata.file_name'}) AS file_name",
        "value AS raw_line",
    )


def scan_text_without_headers(spark: SparkSession, path: str) -> DataFrame:
    """Read ``raw_line`` rows, skipping each file's first line even if it is blank. Files remain splittable."""

    def drop_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        previous_marker = 0
        for batch in batches:
            markers = np.asarray(batch["opening"])
            yield batch.select(["raw_line"]).filter(
                (markers == 0) | (np.diff(markers, prepend=previous_marker) == 0)
            )
            previous_marker = markers[-1]

    # Non-zero only in the first split of a file, and different for each file that a task reads.
    marker_expr = "if(_metadata.file_block_start = 0, xxhash64(_metadata.file_path) | 1, 0) AS opening"
    return (
        spark.read.text(path)
        .selectExpr("value AS raw_line", marker_expr)
        .mapInArrow(drop_headers, "raw_line string")
    )


def number_lines(scanned_df: DataFrame) -> DataFrame:
    """Add ``line_id`` and ``line_no`` to a materialized table with one row per ``scan_text`` row.

    Sorts only one summary row per file split, avoiding a global sort of the lines.
    """
    split_keys = ["_source", "_file", "_offset"]
    splits_df = scanned_df.groupBy(*split_keys).agg(
        count("*").alias("size"), F.max("_sequence").alias("last")
    )
    windows = {
        "line_id": Window.orderBy(*split_keys),
        "line_no": Window.partitionBy("_source").orderBy("_file", "_offset"),
    }
    offsets_df = splits_df.withColumns(
        {
            name: F.sum("size").over(window) - col("last")
            for name, window in windows.items()
        }
    )
    joined_df = scanned_df.join(
        materialize(offsets_df.select(*split_keys, *windows)), split_keys
    )
    return joined_df.withColumns(
        {name: col(name) + col("_sequence") for name in windows}
    )


def read_lines(spark: SparkSession, path: str, archived: bool = False) -> DataFrame:
    """Read numbered lines from text files or, if ``archived``, from a Parquet table of lines."""
    return conform_to_schema(
        (
            read_table(spark, path)
            if archived
            else number_lines(materialize(scan_text(spark, path)))
        ),
        LINES_SCHEMA,
    )


def restore_files(lines_df: DataFrame, path: str) -> None:
    """Write archived lines as text to a new folder, partitioned by ``file_name`` and preserving line order."""
    sorted_df = lines_df.repartitionByRange(
        "file_name", "line_id"
    ).sortWithinPartitions("file_name", "line_id")
    sorted_df.select("file_name", "raw_line").write.partitionBy("file_name").text(path)


def write_text(
    lines_df: DataFrame, path: str, header: str | None = None, ordered: bool = False
) -> None:
    """Write ``raw_line`` to a new folder of text files, each starting with ``header`` if one is given.

    Each task writes its own file, regardless of the size of the original source file. If
    ``ordered``, reading the files in name order yields the lines in ``line_id`` order.
    """
    if ordered:
        lines_df = lines_df.repartitionByRange("line_id").sortWithinPartitions(
            "line_id"
        )
    text = col("raw_line")
    if header is not None:
        is_first_in_partition = monotonically_increasing_id() % 2**33 == 0
        text = concat(when(is_first_in_partition, f"{header}\n").otherwise(""), text)
    lines_df.select(text).write.option("maxRecordsPerFile", 0).text(path)
