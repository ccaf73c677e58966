"""Assign integer indexes to ids and rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfrank.concurrency import map_concurrently
from shelfrank.operators.indexing import add_index, build_key_dictionary
from shelfrank.operators.merging import union_with_label
from shelfrank.operators.numbering import number_parquet_rows
from shelfrank.plans.ingest import index_json, index_table
from shelfrank.plans.maintenance import extend_dictionaries
from shelfrank.queries import sql_parts as sql
from shelfrank.queries.catalog import json_dumps_path, table, table_path
from shelfrank.schema import BOOKS
from shelfrank.sources.scratch import create_scratch_folder


def index_users_and_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add ordered user and book indexes to ``genre_interactions``, write the result once and read it back."""
    return index_table(
        spark,
        table_path(data_dir, "genre_interactions"),
        f"{create_scratch_folder(spark)}/indexed",
    )


INDEX_USERS_AND_BOOKS_SQL = """
SELECT *, (dense_rank() OVER (ORDER BY book_id) - 1)::INT AS book_id_index
FROM (SELECT *, (dense_rank() OVER (ORDER BY user_id) - 1)::INT AS user_id_index
      FROM genre_interactions WHERE user_id IS NOT NULL)
WHERE book_id IS NOT NULL
"""


def json_to_indexed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add row, book and user indexes to the JSON Lines records, write the result once and read it back."""
    return index_json(
        spark,
        json_dumps_path(spark, data_dir, ordered=True),
        f"{create_scratch_folder(spark)}/indexed",
    )


JSON_TO_INDEXED_TABLE_SQL = f"""
SELECT {sql.FIVE_COLUMNS}, row_number() OVER (ORDER BY line_id) - 1 AS row_index,
       (dense_rank() OVER (ORDER BY book_id) - 1)::INT AS book_id_index,
       (dense_rank() OVER (ORDER BY user_id) - 1)::INT AS user_id_index
FROM {sql.JSON_RECORDS} WHERE {sql.HAS_PAIR}
"""


def ordered_key_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build user and book dictionaries from ``genre_interactions``, indexing text ids from 0 in code-point order."""
    interactions = table(spark, data_dir, "genre_interactions")
    dictionaries = map_concurrently(
        spark,
        lambda key: build_key_dictionary(interactions, key).toDF(
            "key_value", "key_index"
        ),
        BOOKS.pair,
    )
    return union_with_label(dict(zip(BOOKS.pair, dictionaries)), "key_column")


ORDERED_KEY_DICTIONARIES_SQL = """
SELECT *, (row_number() OVER (PARTITION BY key_column ORDER BY key_value) - 1)::INT AS key_index
FROM (SELECT DISTINCT key_column, key_value
      FROM (UNPIVOT genre_interactions ON user_id, book_id INTO NAME key_column VALUE key_value))
"""


def dense_user_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a dense, 1-based user index in arbitrary order to ``genre_interactions``, dropping null user ids."""
    return add_index(
        table(spark, data_dir, "genre_interactions"), "user_id", start=1, ordered=False
    )


def book_index_keeping_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a dense, 1-based book index to ``genre_interactions``. Rows with a null book id get a null index."""
    interactions = table(spark, data_dir, "genre_interactions")
    return add_index(interactions, "book_id", start=1, ordered=False, keep_nulls=True)


def number_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a unique, consecutive, 0-based ``row_index`` to every interaction."""
    return number_parquet_rows(table(spark, data_dir, "interactions"), "row_index")


def extend_key_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build id dictionaries from the interactions, then add new ids from the change feed without reindexing."""
    path = f"{create_scratch_folder(spark)}/dictionaries"
    extend_dictionaries(spark, table_path(data_dir, "interactions"), path)
    return extend_dictionaries(spark, table_path(data_dir, "interaction_changes"), path)


EXTEND_KEY_DICTIONARIES_SQL = """
WITH sightings AS (
    SELECT user_id, book_id, false AS in_feed FROM interactions
    UNION ALL SELECT user_id, book_id, true FROM interaction_changes
),
ids AS (
    SELECT key_column, key_value, bool_and(in_feed) AS is_new
    FROM (UNPIVOT sightings ON user_id, book_id INTO NAME key_column VALUE key_value)
    GROUP BY key_column, key_value
)
SELECT key_column, key_value,
       (row_number() OVER (PARTITION BY key_column ORDER BY is_new, key_value) - 1)::INT AS key_index, is_new
FROM ids
"""
