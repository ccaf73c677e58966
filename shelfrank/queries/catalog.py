"""Access the tables in a data folder, each stored as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfrank.operators.model import FactorModel
from shelfrank.plans.ingest import unpack_csv_archive, unpack_json_archive
from shelfrank.plans.models import import_model
from shelfrank.sources.scratch import create_scratch_folder
from shelfrank.sources.tables import read_table


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table."""
    return f"{data_dir}/{name}.parquet"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table."""
    return read_table(spark, table_path(data_dir, name))


def served_model(spark: SparkSession, data_dir: str) -> FactorModel:
    """Load the served model from the ``user_factors`` and ``book_factors`` tables."""
    return FactorModel.from_tables(
        table(spark, data_dir, "user_factors"), table(spark, data_dir, "book_factors")
    )


def served_model_path(spark: SparkSession, data_dir: str) -> str:
    """Save a scratch copy of the ``served_model`` that jobs can load and update, and return its path."""
    path = f"{create_scratch_folder(spark)}/model"
    import_model(
        spark,
        table_path(data_dir, "user_factors"),
        table_path(data_dir, "book_factors"),
        path,
    )
    return path


def csv_export_path(spark: SparkSession, data_dir: str) -> str:
    """Unpack the ``csv_lines`` archive into CSV files and return the folder path."""
    path = f"{create_scratch_folder(spark)}/export"
    unpack_csv_archive(spark, table_path(data_dir, "csv_lines"), path)
    return path


def json_dumps_path(spark: SparkSession, data_dir: str, ordered: bool = False) -> str:
    """Unpack the ``json_lines`` archive into JSON Lines files and return the folder path."""
    path = f"{create_scratch_folder(spark)}/dumps"
    unpack_json_archive(spark, table_path(data_dir, "json_lines"), path, ordered)
    return path
