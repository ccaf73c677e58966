"""Ingest raw JSON and CSV files into typed, indexed Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count_if, struct, when

from shelfrank.operators.indexing import add_indexes, index_column_name
from shelfrank.operators.numbering import number_rows
from shelfrank.operators.skew import lookup
from shelfrank.operators.topk import first_k
from shelfrank.schema import (
    BOOKS,
    INTERACTION_COLUMNS,
    INTERACTIONS_SCHEMA,
    TEXT_INTERACTIONS_SCHEMA,
    filter_not_null,
)
from shelfrank.sources.csv_files import (
    VERDICTS,
    validate_csv_lines,
    read_csv,
    unpack_csv,
    write_csv,
)
from shelfrank.sources.json_files import (
    parse_json_lines,
    get_valid_records,
    get_unreadable_lines,
)
from shelfrank.sources.lines import (
    FILE_ORDER,
    number_lines,
    read_lines,
    restore_files,
    scan_text,
    write_text,
)
from shelfrank.sources.scratch import materialize, scratch_scope
from shelfrank.sources.tables import create_table, read_table, replace_table


def unpack_csv_archive(spark: SparkSession, archive_path: str, csv_path: str) -> None:
    """Restore an archived table of CSV lines to a new folder of CSV files for re-ingestion."""
    unpack_csv(read_lines(spark, archive_path, archived=True), csv_path)


def unpack_json_archive(
    spark: SparkSession, archive_path: str, json_path: str, ordered: bool = False
) -> None:
    """Restore an archived table of JSON lines to a new folder of files for re-ingestion.

    File names and line order are preserved. If ``ordered``, all lines are instead written as a single
    dump in archive order, which matters for row numbering.
    """
    lines = read_lines(spark, archive_path, archived=True)
    if ordered:
        write_text(lines, json_path, ordered=True)
    else:
        restore_files(lines, json_path)


def json_to_csv(
    spark: SparkSession,
    json_path: str,
    csv_path: str,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Convert JSON Lines dumps to the five-column interactions CSV, overwriting existing output.

    Lines that aren't JSON objects are quarantined in a Parquet table with their file name and line
    number. The table defaults to ``_quarantine`` inside the CSV folder, where readers ignore it.
    Returns the CSV as read back.
    """
    with scratch_scope(spark):
        parsed = materialize(
            parse_json_lines(scan_text(spark, json_path), keep_blank=True)
        )
        write_csv(get_valid_records(parsed).select(*INTERACTION_COLUMNS), csv_path)
        malformed_lines = get_unreadable_lines(
            number_lines(parsed), "file_name", "line_no"
        )
        replace_table(malformed_lines, quarantine_path or f"{csv_path}/_quarantine")
    return read_csv(spark, csv_path, TEXT_INTERACTIONS_SCHEMA, multi_line=True)


def extract_trial(
    spark: SparkSession,
    json_path: str,
    csv_path: str,
    max_records: int | None = None,
    archived: bool = False,
) -> DataFrame:
    """Write the first ``max_records`` records (default: all) of each JSON Lines dump to CSV for trial runs.

    Returns the extracted records with their ``line_id`` and ``file_name``.
    """
    lines = read_lines(spark, json_path, archived)
    records = (
        get_valid_records(parse_json_lines(lines))
        if max_records is None
        else _first_records(lines, max_records)
    )
    records = materialize(records.select("line_id", "file_name", *INTERACTION_COLUMNS))
    write_csv(records.select(*INTERACTION_COLUMNS), csv_path)
    return records


def _first_records(lines: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` valid records of each file.

    A file is parsed in full only if its first ``2 * limit`` lines contain too few valid records.
    """

    def parse_and_limit(candidate_lines: DataFrame) -> DataFrame:
        return first_k(
            get_valid_records(parse_json_lines(candidate_lines)),
            ["file_name"],
            ["line_id"],
            limit,
        )

    boundary_records = parse_and_limit(lines.where(col("line_no") <= 2 * limit)).where(
        col("place") == limit
    )
    file_cutoffs = materialize(
        boundary_records.select("file_name", col("line_id").alias("last_id"))
    )
    return parse_and_limit(
        lookup(lines, file_cutoffs, "file_name", "left").where(
            "last_id IS NULL OR line_id <= last_id"
        )
    )


def load_csv(
    spark: SparkSession,
    csv_path: str,
    parquet_path: str,
    text_ids: bool = False,
    strict: bool = False,
    multi_line: bool = False,
) -> DataFrame:
    """Convert a CSV export to Parquet, overwriting existing output.

    Malformed fields become null, or fail the job if ``strict``. Set ``multi_line`` if text ids contain
    line breaks. Returns the table as read back.
    """
    schema = TEXT_INTERACTIONS_SCHEMA if text_ids else INTERACTIONS_SCHEMA
    return replace_table(
        read_csv(spark, csv_path, schema, strict, multi_line), parquet_path
    )


def audit_csv(
    spark: SparkSession, csv_path: str, quarantine_path: str, archived: bool = False
) -> DataFrame:
    """Validate CSV lines, quarantine the malformed ones and return per-file counts by validation status.

    The counts show how many lines would load with nulls. The quarantine table holds the file name,
    line number, reason and raw text of every line with the wrong field count or an invalid value.
    """
    status = col("verdict")
    is_malformed = status.isin("wrong_width", "bad_value")
    validated_lines = validate_csv_lines(read_lines(spark, csv_path, archived))
    error_details = when(
        is_malformed, struct("line_no", status.alias("reason"), "raw_line")
    ).alias("evidence")
    validated_lines = materialize(
        validated_lines.select("file_name", "verdict", error_details)
    )
    replace_table(
        validated_lines.where(is_malformed).select("file_name", "evidence.*"),
        quarantine_path,
    )
    return validated_lines.groupBy("file_name").agg(
        bool_or(status == "good_header").alias("header_ok"),
        count_if(status.isin(*VERDICTS)).alias("n_lines"),
        *(count_if(status == name).alias(f"n_{name}") for name in VERDICTS),
    )


def index_table(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Write interactions with integer user and book indexes, unless the output already exists."""
    interactions = read_table(spark, input_path, BOOKS.pair)
    return create_table(
        spark, output_path, lambda: add_indexes(interactions, BOOKS.pair)
    )


def index_json(spark: SparkSession, json_path: str, output_path: str) -> DataFrame:
    """Write JSON Lines records to a table with row, book and user indexes, unless it already exists.

    Records with a null user or book id are dropped. Rows are numbered in file order, then line order.
    """

    def build_indexed_table() -> DataFrame:
        records = materialize(
            filter_not_null(
                get_valid_records(parse_json_lines(scan_text(spark, json_path))),
                *BOOKS.pair,
            )
        )
        indexed = add_indexes(number_rows(records, "row_index", FILE_ORDER), BOOKS.pair)
        return indexed.select(
            *INTERACTION_COLUMNS,
            "row_index",
            index_column_name(BOOKS.item),
            index_column_name(BOOKS.user),
        )

    return create_table(spark, output_path, build_indexed_table)
