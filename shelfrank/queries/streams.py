"""Run each streaming job until it has processed all available input, then return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfrank.plans.models import SavedModel
from shelfrank.queries import sql_parts as sql
from shelfrank.queries.catalog import served_model_path, table_path
from shelfrank.schema import INTERACTION_COLUMNS, INTERACTIONS_SCHEMA
from shelfrank.sources.scratch import create_scratch_folder
from shelfrank.sources.versions import VersionedTable
from shelfrank.streaming import serving, tables


def stream_csv_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse incoming CSV lines and append them to a Parquet table."""
    output_dir = create_scratch_folder(spark)
    tables.load_csv_lines(
        spark, table_path(data_dir, "csv_lines"), output_dir
    ).awaitTermination()
    return spark.read.schema(f"line_id long, {INTERACTIONS_SCHEMA.toDDL()}").parquet(
        output_dir
    )


STREAM_CSV_TO_PARQUET_SQL = f"SELECT * FROM {sql.CSV_ROWS}"


def stream_json_to_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append incoming JSON records to a versioned table. Malformed lines are quarantined."""
    lines_path = table_path(data_dir, "json_lines")
    output_dir = create_scratch_folder(spark)
    tables.load_json_lines(
        spark, lines_path, f"{output_dir}/records", f"{output_dir}/quarantine"
    ).awaitTermination()
    return VersionedTable(spark, f"{output_dir}/records").read()


STREAM_JSON_TO_INTERACTIONS_SQL = (
    f"SELECT line_id, {sql.FIVE_COLUMNS} FROM {sql.JSON_RECORDS}"
)


def stream_frequent_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track users who reach the 20-interaction threshold through incoming changes."""
    changes_path = table_path(data_dir, "interaction_changes")
    output_dir = create_scratch_folder(spark)
    tables.track_newly_active(
        spark, changes_path, table_path(data_dir, "interactions"), output_dir, 20
    ).awaitTermination()
    return tables.newly_active_table(spark, output_dir).read()


STREAM_FREQUENT_USERS_SQL = f"""
SELECT user_id, coalesce(n_rows, 0) AS n_stored, n_changes
FROM (SELECT user_id, count(DISTINCT change_id) AS n_changes
      FROM interaction_changes WHERE user_id IS NOT NULL GROUP BY user_id)
LEFT JOIN {sql.ACTIVITY} USING (user_id)
WHERE n_stored < 20 AND n_stored + n_changes >= 20
"""


def stream_split_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate incoming changes and append each to the train, validation or test set."""
    output_dir = create_scratch_folder(spark)
    tables.route_splits(
        spark, table_path(data_dir, "interaction_changes"), output_dir
    ).awaitTermination()
    return spark.read.schema(
        f"change_id long, {INTERACTIONS_SCHEMA.toDDL()}, split string"
    ).parquet(output_dir)


STREAM_SPLIT_ROUTING_SQL = f"""
SELECT change_id, {sql.FIVE_COLUMNS}, {sql.SPLIT} AS split FROM {sql.DISTINCT_CHANGES} WHERE user_id IS NOT NULL
"""


def stream_latest_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest change for each user-book pair, handling late and redelivered changes."""
    output_dir = create_scratch_folder(spark)
    tables.track_latest(
        spark, table_path(data_dir, "interaction_changes"), output_dir
    ).awaitTermination()
    return (
        tables.latest_table(spark, output_dir)
        .read()
        .select(*INTERACTION_COLUMNS, "change_id")
    )


STREAM_LATEST_INTERACTIONS_SQL = f"SELECT * FROM {sql.LATEST_CHANGES}"


def stream_user_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a lookup table that maps each new string user id to the next available index."""
    output_dir = create_scratch_folder(spark)
    tables.index_users(
        spark, table_path(data_dir, "genre_interactions"), output_dir
    ).awaitTermination()
    return VersionedTable(spark, output_dir).read()


def stream_score_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate incoming changes and score them with the served model, dropping cold-start rows."""
    changes_path = table_path(data_dir, "interaction_changes")
    output_dir = create_scratch_folder(spark)
    serving.score_changes(
        spark, changes_path, served_model_path(spark, data_dir), output_dir
    ).awaitTermination()
    return VersionedTable(spark, output_dir).read()


STREAM_SCORE_CHANGES_SQL = f"""
SELECT change_id, user_id, book_id, rating, {sql.DOT_PRODUCT}::FLOAT AS prediction
FROM {sql.DISTINCT_CHANGES} {sql.JOIN_FACTORS}
"""


def stream_daily_model_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the served model's daily error and coverage on incoming ratings, to decide when to retrain."""
    changes_path = table_path(data_dir, "interaction_changes")
    output_dir = create_scratch_folder(spark)
    serving.track_daily_error(
        spark, changes_path, served_model_path(spark, data_dir), output_dir
    ).awaitTermination()
    return (
        VersionedTable(spark, output_dir)
        .read()
        .select("change_date", "n_changes", "n_scored", "rmse", "mae")
    )


STREAM_DAILY_MODEL_ERROR_SQL = f"""
SELECT changed_at::DATE AS change_date, count(*) AS n_changes, count(prediction) AS n_scored,
       {sql.RMSE}, {sql.MAE}
FROM (
    SELECT changed_at, rating, {sql.DOT_PRODUCT} AS prediction
    FROM {sql.DISTINCT_CHANGES} LEFT JOIN user_factors USING (user_id) LEFT JOIN book_factors USING (book_id)
    WHERE changed_at IS NOT NULL AND {sql.IS_COMPLETE_RATING}
)
GROUP BY change_date
"""


def stream_model_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the served model by recomputing factors for the users and books in the change feed."""
    model_path = served_model_path(spark, data_dir)
    changes_path = table_path(data_dir, "interaction_changes")
    interactions_path = table_path(data_dir, "interactions")
    serving.keep_model_fresh(
        spark, changes_path, interactions_path, model_path, create_scratch_folder(spark)
    ).awaitTermination()
    return SavedModel(spark, model_path).load().by_side()
