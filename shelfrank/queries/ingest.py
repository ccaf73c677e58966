"""Load raw source data and combine it with the stored interactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfrank.operators.merging import (
    deduplicate_pairs,
    except_distinct,
    union_with_label,
)
from shelfrank.plans import ingest
from shelfrank.plans.maintenance import merge_changes
from shelfrank.queries import sql_parts as sql
from shelfrank.queries.catalog import (
    csv_export_path,
    json_dumps_path,
    table,
    table_path,
)
from shelfrank.schema import (
    INTERACTION_COLUMNS,
    INTERACTIONS_SCHEMA,
    MEASURES,
    conform_to_schema,
)
from shelfrank.sources.csv_files import parse_csv_lines
from shelfrank.sources.scratch import create_scratch_folder


def json_to_interactions_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the JSON Lines dumps to the five-column CSV and read it back. Malformed lines are quarantined."""
    output_dir = create_scratch_folder(spark)
    return ingest.json_to_csv(
        spark,
        json_dumps_path(spark, data_dir),
        f"{output_dir}/csv",
        f"{output_dir}/quarantine",
    )


JSON_TO_INTERACTIONS_CSV_SQL = f"SELECT {sql.FIVE_COLUMNS} FROM {sql.JSON_RECORDS}"


def json_trial_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100 records of each dump and write them to CSV for trial runs."""
    lines_path = table_path(data_dir, "json_lines")
    return ingest.extract_trial(
        spark,
        lines_path,
        f"{create_scratch_folder(spark)}/csv",
        max_records=100,
        archived=True,
    )


JSON_TRIAL_EXTRACT_SQL = f"""
SELECT * FROM {sql.JSON_RECORDS} QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY line_id) <= 100
"""


def csv_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV export with its declared schema, write it to Parquet and read it back."""
    return ingest.load_csv(
        spark,
        csv_export_path(spark, data_dir),
        f"{create_scratch_folder(spark)}/interactions",
    )


CSV_TO_PARQUET_SQL = f"SELECT {sql.FIVE_COLUMNS} FROM {sql.CSV_ROWS}"


def csv_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count blank, malformed, incomplete and clean lines per CSV file. Malformed lines are quarantined."""
    quarantine_path = f"{create_scratch_folder(spark)}/quarantine"
    return ingest.audit_csv(
        spark, table_path(data_dir, "csv_lines"), quarantine_path, archived=True
    )


_HAS_BAD_VALUE = " OR ".join(
    f"(fields[{pos}] <> '' AND {sql.csv_integer(pos)} IS NULL)" for pos in range(1, 6)
)
CSV_LOAD_AUDIT_SQL = f"""
SELECT file_name,
       bool_or(line_no = 1 AND raw_line = 'user_id,book_id,is_read,rating,is_reviewed') AS header_ok,
       count(verdict) AS n_lines,
       count(*) FILTER (verdict = 'blank') AS n_blank,
       count(*) FILTER (verdict = 'wrong_width') AS n_wrong_width,
       count(*) FILTER (verdict = 'bad_value') AS n_bad_value,
       count(*) FILTER (verdict = 'incomplete') AS n_incomplete,
       count(*) FILTER (verdict = 'clean') AS n_clean
FROM (
    SELECT *, CASE WHEN line_no = 1 THEN NULL
                   WHEN trim(raw_line, ' ') = '' THEN 'blank'
                   WHEN len(fields) <> 5 THEN 'wrong_width'
                   WHEN {_HAS_BAD_VALUE} THEN 'bad_value'
                   WHEN list_contains(fields, '') THEN 'incomplete'
                   ELSE 'clean' END AS verdict
    FROM {sql.CSV_FIELDS}
)
GROUP BY file_name
"""


def union_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the stored table, the change feed and the CSV export, labelling each row with its source."""
    source_dfs = {
        "interactions": table(spark, data_dir, "interactions"),
        "interaction_changes": table(spark, data_dir, "interaction_changes"),
        "csv_lines": parse_csv_lines(table(spark, data_dir, "csv_lines")),
    }
    return union_with_label(
        {
            name: conform_to_schema(df, INTERACTIONS_SCHEMA)
            for name, df in source_dfs.items()
        },
        "source_table",
    )


UNION_DELIVERIES_SQL = f"""
SELECT 'interactions' AS source_table, {sql.FIVE_COLUMNS} FROM interactions
UNION ALL SELECT 'interaction_changes', {sql.FIVE_COLUMNS} FROM interaction_changes
UNION ALL SELECT 'csv_lines', {sql.FIVE_COLUMNS} FROM {sql.CSV_ROWS}
"""


def subtract_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct interactions in the change feed that are not yet in the stored table."""
    changes_df = table(spark, data_dir, "interaction_changes").select(
        *INTERACTION_COLUMNS
    )
    return except_distinct(changes_df, table(spark, data_dir, "interactions"))


SUBTRACT_INTERACTIONS_SQL = f"""
SELECT {sql.FIVE_COLUMNS} FROM interaction_changes EXCEPT SELECT {sql.FIVE_COLUMNS} FROM interactions
"""


def upsert_interaction_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest change for each user-book pair into a stored copy of the interactions."""
    merged_df = merge_changes(
        spark,
        table_path(data_dir, "interaction_changes"),
        f"{create_scratch_folder(spark)}/interactions",
        initial_path=table_path(data_dir, "interactions"),
    )
    return merged_df.select(*INTERACTION_COLUMNS, "change_id")


UPSERT_INTERACTION_CHANGES_SQL = f"""
WITH latest AS {sql.LATEST_CHANGES}
SELECT * FROM latest
UNION ALL SELECT {sql.FIVE_COLUMNS}, NULL FROM interactions ANTI JOIN latest USING (user_id, book_id)
"""


def collapse_repeated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate interactions to one row per user-book pair, taking the maximum of each measure."""
    return deduplicate_pairs(table(spark, data_dir, "interactions"), MEASURES)


COLLAPSE_REPEATED_PAIRS_SQL = f"""
SELECT user_id, book_id, max(is_read) AS is_read, max(rating) AS rating, max(is_reviewed) AS is_reviewed,
       count(*) AS n_rows
FROM interactions WHERE {sql.HAS_PAIR} GROUP BY user_id, book_id
"""
