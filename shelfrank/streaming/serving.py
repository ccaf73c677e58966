"""Streaming queries that score with the served model, monitor its error and update it incrementally.

Scoring runs per micro-batch rather than as a stream-static join. This allows checking the size of the
factor tables before broadcasting them, handling skewed user keys and picking up newly published models.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sqrt, to_date, try_divide
from pyspark.sql.streaming import StreamingQuery

from shelfrank.operators.errors import residual
from shelfrank.operators.merging import get_latest_changes, upsert_pairs
from shelfrank.operators.skew import fits_broadcast
from shelfrank.operators.updating import AffectedIds, refit_affected_factors
from shelfrank.plans.models import SavedModel
from shelfrank.schema import (
    BOOKS,
    CHANGES_SCHEMA,
    filter_complete_ratings,
    filter_not_null,
)
from shelfrank.sources.scratch import materialize
from shelfrank.sources.tables import read_table
from shelfrank.sources.versions import VersionedTable
from shelfrank.streaming.runner import (
    StreamOptions,
    for_each_batch,
    read_deduplicated_changes,
    read_stream,
)
from shelfrank.streaming.tables import latest_table


def score_changes(
    spark: SparkSession,
    changes_path: str,
    model_path: str,
    table_path: str,
    pace: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Append each change the saved model can score, with its prediction, to a versioned table exactly once."""
    saved_model = SavedModel(spark, model_path)
    table = VersionedTable(spark, table_path)

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        table.append(saved_model.load().score(batch_df), tag)

    stream_df = read_deduplicated_changes(spark, changes_path, pace).select(
        "change_id", *BOOKS.pair, BOOKS.rating
    )
    return for_each_batch(stream_df, write_batch, table_path, pace)


def track_daily_error(
    spark: SparkSession,
    changes_path: str,
    model_path: str,
    table_path: str,
    pace: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Maintain a versioned table of the saved model's ``rmse`` and ``mae`` per UTC ``change_date``.

    ``n_changes`` counts a day's ratings, and ``n_scored`` counts those whose user and book are in the model.
    The table also stores the error sums, so a late-arriving change updates the metrics for its date.
    """
    saved_model = SavedModel(spark, model_path)
    table = VersionedTable(spark, table_path)
    sum_exprs = {
        "n_changes": lit(1),
        "n_scored": col(BOOKS.prediction).isNotNull().cast("int"),
        "squared_error": residual() ** 2,
        "absolute_error": F.abs(residual()),
    }

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        scored_df = saved_model.load().score(
            batch_df, keep_cold=True, data_type="double"
        )
        errors_df = scored_df.select(
            to_date("changed_at").alias("change_date"),
            *(expr.alias(name) for name, expr in sum_exprs.items()),
        )
        if table.exists():
            errors_df = errors_df.unionByName(
                table.read().select("change_date", *sum_exprs)
            )
        daily_df = errors_df.groupBy("change_date").agg(
            *(F.sum(name).alias(name) for name in sum_exprs)
        )
        rmse = sqrt(try_divide("squared_error", "n_scored"))
        mae = try_divide("absolute_error", "n_scored")
        table.replace(daily_df.withColumns({"rmse": rmse, "mae": mae}), tag)

    stream_df = filter_complete_ratings(
        filter_not_null(
            read_deduplicated_changes(spark, changes_path, pace), "changed_at"
        )
    )
    return for_each_batch(
        stream_df.select("changed_at", *BOOKS.pair, BOOKS.rating),
        write_batch,
        table_path,
        pace,
    )


def keep_model_fresh(
    spark: SparkSession,
    changes_path: str,
    interactions_path: str,
    model_path: str,
    work_path: str,
    reg_param: float = 0.1,
    pace: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Refit the books, then the users, affected by each micro-batch and publish their new factors.

    Each id is refit on all its current ratings: the stored interactions with the latest change per
    user-book pair applied. A new id is added once it shares a rating with a user or book in the model.
    Unaffected ids keep their factors, and each batch is published atomically, exactly once.
    """
    saved_model = SavedModel(spark, model_path)
    latest_changes = latest_table(spark, work_path)
    columns = [*BOOKS.pair, BOOKS.rating]
    interactions_df = read_table(spark, interactions_path, columns).select(*columns)

    def update_model(batch_df: DataFrame, tag: str) -> None:
        if saved_model.table.has_tag(tag) or batch_df.isEmpty():
            return
        latest_changes.upsert(get_latest_changes(batch_df), tag)
        affected = AffectedIds(batch_df)
        existing_df = affected.marked(interactions_df)
        # The upsert reads its input several times, so materialize it to avoid repeating the shuffles that mark affected rows.
        if not all(map(fits_broadcast, affected.ids.values())):
            existing_df = materialize(existing_df)
        ratings_df = upsert_pairs(
            existing_df,
            materialize(
                affected.marked(latest_changes.read(affected.narrow).select(*columns))
            ),
        )
        saved_model.update(
            refit_affected_factors(saved_model.load(), ratings_df, affected, reg_param),
            tag,
        )

    return for_each_batch(
        filter_not_null(
            read_stream(spark, changes_path, CHANGES_SCHEMA, pace), *BOOKS.pair
        ),
        update_model,
        work_path,
        pace,
    )
