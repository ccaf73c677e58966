"""Filter, sample and split the interactions into datasets for modelling."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, explode

from shelfrank.functions.draws import SEED
from shelfrank.functions.numbers import percentage, total
from shelfrank.operators.activity import find_active_users, count_rows_per_id
from shelfrank.operators.profiling import set_sizes
from shelfrank.operators.sampling import is_sampled, matching_sample_percents
from shelfrank.operators.skew import lookup
from shelfrank.operators.splitting import HoldOut
from shelfrank.schema import BOOKS, INTERACTION_COLUMNS
from shelfrank.sources.scratch import materialize, scratch_scope
from shelfrank.sources.tables import read_table, replace_table, small_table

log = logging.getLogger(__name__)


def build_subset(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    threshold: int = 500,
    fraction: float = 0.01,
    seed: int = SEED,
) -> DataFrame:
    """Sample the users with at least ``threshold`` rows and write all rows of the sampled users.

    Logs and returns a one-row summary with the percentage of users removed by the threshold and the
    number of users and rows kept.
    """
    is_active = col("n_rows") >= threshold
    is_selected = is_active & is_sampled(fraction, seed)
    interactions = read_table(spark, input_path, INTERACTION_COLUMNS)
    with scratch_scope(spark):
        activity = materialize(count_rows_per_id(interactions, BOOKS.user))
        replace_table(
            lookup(
                interactions,
                activity.where(is_selected).select(BOOKS.user),
                BOOKS.user,
                "semi",
            ),
            output_path,
        )
        counts = activity.agg(
            count("*").alias("n_users"),
            count_if(~is_active).alias("users_removed"),
            count_if(is_selected).alias("users_kept"),
            total("n_rows", is_selected).alias("rows_kept"),
        )
        report = counts.withColumn(
            "pct_users_removed", percentage("users_removed", "n_users")
        )
        report_rows = report.collect()
    log.info("stored the subset at %s: %s", output_path, report_rows[0].asDict())
    return small_table(spark, report_rows, report.schema.toDDL())


def build_nested_subsets(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    threshold: int = 500,
    percents: Sequence[int] = (1, 10, 25, 100),
    seed: int = SEED,
) -> DataFrame:
    """Write nested samples of the active users, each in full to its own ``sample_pct=N`` partition.

    Each sample is a superset of the smaller ones. Returns the user, row and book counts per sample.
    """
    interactions = read_table(spark, input_path, INTERACTION_COLUMNS)
    with scratch_scope(spark):
        user_assignments = find_active_users(interactions, threshold).select(
            BOOKS.user, matching_sample_percents(percents, seed).alias("sample_pct")
        )
        samples = lookup(
            interactions, materialize(user_assignments), BOOKS.user
        ).withColumn("sample_pct", explode("sample_pct"))
        output_df = replace_table(samples, output_path, ["sample_pct"])
    sizes = set_sizes(
        output_df,
        col("sample_pct"),
        {percent: [percent] for percent in percents},
        "sample_pct",
    )
    return sizes.select("sample_pct", "n_users", "n_rows", "n_books")


def store_split(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    weights: Sequence[float] = HoldOut.weights,
    held_fraction: float = HoldOut.held_fraction,
    seed: int = SEED,
) -> DataFrame:
    """Write the train, validation and test sets to partitions ``split=train``, ``split=val`` and ``split=test``.

    Returns the labelled rows as read back.
    """
    splitter = HoldOut(weights, held_fraction, seed)
    return replace_table(
        splitter.label(read_table(spark, input_path, BOOKS.pair)),
        output_path,
        ["split"],
    )
