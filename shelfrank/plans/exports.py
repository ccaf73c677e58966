"""Export models in Spark ML format for applications that don't use this library."""

from __future__ import annotations

import json
import time
import uuid

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfrank.operators.indexing import index_column_name, assign_key_indexes
from shelfrank.operators.merging import union_with_label
from shelfrank.plans.models import SavedModel
from shelfrank.schema import BOOKS, Roles
from shelfrank.sources.scratch import scratch_scope
from shelfrank.sources.tables import read_table, replace_table, small_table

_SIDES = ("user", "item")


def export_model(
    spark: SparkSession, model_path: str, export_path: str, roles: Roles = BOOKS
) -> DataFrame:
    """Export a saved model in the format read by Spark's ``ALSModel.load``, overwriting any previous export.

    The format requires 32-bit ids, so users and items are each indexed from 0 in id order. The exported
    ``userDictionary`` and ``itemDictionary`` tables map each id to the index column that the loaded
    model expects. Returns the reloaded export: ``side``, ``id``, ``model_index`` and ``features``.
    """
    model = SavedModel(spark, model_path, roles).load()

    def write_metadata(*lines: str) -> None:
        metadata_df = small_table(spark, zip(lines), "value string").coalesce(1)
        metadata_df.write.mode("overwrite").text(f"{export_path}/metadata")

    # Clear the metadata first so that an interrupted export can't be loaded as a complete model.
    write_metadata()
    with scratch_scope(spark):
        for side, key, factors in zip(_SIDES, roles.pair, (model.users, model.items)):
            indexed_factors, index_col = assign_key_indexes(factors, key), col(
                index_column_name(key)
            )
            replace_table(
                indexed_factors.select(key, index_col),
                f"{export_path}/{side}Dictionary",
            )
            replace_table(
                indexed_factors.select(index_col.alias("id"), "features"),
                f"{export_path}/{side}Factors",
            )
    write_metadata(json.dumps(_build_als_metadata(spark, model.rank, roles)))
    return _read_export(spark, export_path, roles)


def _build_als_metadata(spark: SparkSession, rank: int, roles: Roles) -> dict:
    column_params = {
        "userCol": index_column_name(roles.user),
        "itemCol": index_column_name(roles.item),
        "predictionCol": roles.prediction,
    }
    return {
        "class": "org.apache.spark.ml.recommendation.ALSModel",
        "timestamp": int(1000 * time.time()),
        "sparkVersion": spark.version,
        "uid": f"als_{uuid.uuid4().hex[:12]}",
        "paramMap": {**column_params, "coldStartStrategy": "drop"},
        "defaultParamMap": {"blockSize": 4096},
        "rank": rank,
    }


def _read_export(spark: SparkSession, export_path: str, roles: Roles) -> DataFrame:
    als_model = ALSModel.load(export_path)
    factors_by_side = {}
    for label, side, factors in zip(
        roles.sides, _SIDES, (als_model.userFactors, als_model.itemFactors)
    ):
        dictionary = read_table(spark, f"{export_path}/{side}Dictionary").toDF(
            "id", "model_index"
        )
        factors_by_side[label] = dictionary.join(
            factors.toDF("model_index", "features"), "model_index"
        )
    return union_with_label(factors_by_side, "side").select(
        "side", "id", "model_index", "features"
    )
