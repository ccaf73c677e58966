"""Full-catalogue top-k recommendations and item-to-item similarity."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    floor,
    lit,
    log10,
    row_number,
)

from shelfrank.functions.numbers import l2_norm, total, unit_vector
from shelfrank.operators.activity import materialize_user_set
from shelfrank.operators.merging import union_with_label
from shelfrank.operators.model import FactorModel, vector_length
from shelfrank.operators.numbering import number_rows
from shelfrank.operators.ranking import list_metrics, mean_metrics
from shelfrank.operators.search import (
    get_query_exclusions,
    first_k_eligible_items,
    places,
    search,
)
from shelfrank.operators.skew import lookup, lookup_each
from shelfrank.operators.topk import first_k
from shelfrank.schema import BOOKS, Roles, filter_not_null
from shelfrank.sources.scratch import materialize

# Target recall for approximate search, with enough margin to stay above 90% despite calibration sampling error.
APPROXIMATE_RECALL = 0.95


def recommend(
    model: FactorModel,
    interactions: DataFrame,
    k: int = 10,
    cell_size: int | None = None,
    recall: float = 1,
) -> DataFrame:
    """Return each user's top ``k`` items by score, excluding items in their ``interactions``.

    The result has the user, a 1-based ``place``, the item and its ``score``. Ties are broken by
    ascending item id. The search is exact by default; a ``recall`` below 1 makes it approximate,
    with that target recall.
    """
    queries, items, exclusions = _build_search_inputs(model, interactions)
    return _restore_column_names(
        places(search(queries, items, model.rank, k, exclusions, cell_size, recall)),
        model.roles,
    )


def cast_scores_to_float(recommendations: DataFrame, roles: Roles = BOOKS) -> DataFrame:
    """Cast scores to 32-bit floats and re-rank, breaking any new ties by item id."""
    window = Window.partitionBy(roles.user).orderBy(desc("score"), roles.item)
    float_scores = recommendations.withColumn("score", col("score").cast("float"))
    return float_scores.withColumn("place", row_number().over(window))


def recommend_popular_items(
    interactions: DataFrame,
    k: int = 10,
    users: DataFrame | None = None,
    roles: Roles = BOOKS,
) -> DataFrame:
    """Return each user's top ``k`` unseen items, ranked by distinct user count (``n_users``).

    Covers the given ``users``, or by default every user with at least one interaction.
    """
    exclusions = _get_excluded_pairs(interactions, roles)
    popularity = materialize(
        exclusions.groupBy("item").agg(count_distinct("query").alias("n_users"))
    )
    ranked_items = number_rows(popularity, "position", [desc("n_users"), "item"])
    if users is not None:
        exclusions = materialize(
            get_query_exclusions(
                materialize_user_set(users, roles).toDF("query"), exclusions
            )
        )
    return _restore_column_names(
        first_k_eligible_items(exclusions, ranked_items, k), roles
    )


def recommend_or_popular(
    model: FactorModel, interactions: DataFrame, users: DataFrame, k: int = 10
) -> DataFrame:
    """Recommend items for all ``users``, falling back to popular items for cold-start users.

    A cold-start user has a missing or all-zero factor vector. The ``basis`` column records the
    source of each recommendation: 'model' or 'popularity'.
    """
    user_col, item_col = model.roles.pair
    users = materialize_user_set(users, model.roles)
    user_factors = materialize(
        model.users.where(l2_norm("features", model.rank) > 0).join(
            users, user_col, "semi"
        )
    )
    recs_by_basis = {
        "model": recommend(replace(model, users=user_factors), interactions, k),
        "popularity": recommend_popular_items(
            interactions, k, users.join(user_factors, user_col, "anti"), model.roles
        ),
    }
    combined = union_with_label(
        {
            basis: df.select(user_col, "place", item_col)
            for basis, df in recs_by_basis.items()
        },
        "basis",
    )
    return combined.select(user_col, "place", item_col, "basis")


def exposure_by_popularity(
    model: FactorModel, interactions: DataFrame, k: int = 10
) -> DataFrame:
    """Summarize catalogue coverage and exposure of the top ``k`` recommendations by popularity bucket.

    Items are bucketed by distinct user count: ``min_users`` is 0, 1, 10, 100 and so on. Each bucket
    reports its item count (``n_books``), the number of items recommended at least once
    (``n_recommended``) and their total number of recommendations (``n_places``).
    """
    user_col, item_col = model.roles.pair
    popularity = (
        filter_not_null(interactions, user_col, item_col)
        .groupBy(item_col)
        .agg(count_distinct(user_col).alias("n_users"))
    )
    exposure = recommend(model, interactions, k).groupBy(item_col).count()
    bucket = coalesce(F.pow(10, floor(log10("n_users"))).cast("long"), lit(0)).alias(
        "min_users"
    )
    return (
        model.items.join(popularity, item_col, "left")
        .join(exposure, item_col, "left")
        .groupBy(bucket)
        .agg(
            count("*").alias("n_books"),
            count("count").alias("n_recommended"),
            total("count").alias("n_places"),
        )
    )


def catalogue_metrics(
    model: FactorModel, interactions: DataFrame, held_out: DataFrame, k: int = 500
) -> DataFrame:
    """Evaluate ``recommend`` on later, ``held_out`` interactions and return one row of mean ranking metrics.

    An item is relevant only if it could have been recommended: it is in the model and not in the
    user's earlier ``interactions``. Only users with a relevant item are searched and evaluated. Once
    ``k`` items outscore all of a user's relevant items, that user has no hits and their search can
    stop early.
    """
    queries, items, exclusions = _build_search_inputs(model, interactions)
    known_ids = {"query": queries.select("query"), "item": items.select("item")}
    held_out_pairs = materialize(
        lookup_each(
            _get_excluded_pairs(held_out, model.roles), known_ids, "semi"
        ).distinct()
    )
    seen_pairs = lookup(
        exclusions, held_out_pairs, held_out_pairs.columns, "semi"
    ).distinct()
    relevant = materialize(
        held_out_pairs.join(seen_pairs, held_out_pairs.columns, "anti")
    )

    roles = Roles("query", "item")
    scored = FactorModel(queries, items, model.rank, roles).score(
        relevant, data_type="double"
    )
    eval_queries = materialize(
        queries.join(
            scored.groupBy("query").agg(F.max(roles.prediction).alias("target")),
            "query",
        )
    )
    recommendations = places(search(eval_queries, items, model.rank, k, exclusions))
    return mean_metrics(list_metrics(recommendations, relevant, k, roles))


def similar_items(
    factors: DataFrame,
    k: int = 10,
    cell_size: int | None = None,
    recall: float = APPROXIMATE_RECALL,
    roles: Roles = BOOKS,
) -> DataFrame:
    """Return each item's ``k`` nearest neighbours by cosine similarity, excluding itself and zero vectors.

    ``recall`` is an approximate lower bound on the fraction of true neighbours returned. The
    ``similarity`` values are always exact.
    """
    rank = vector_length(factors)
    nonzero_factors = factors.where(l2_norm("features", rank) > 0)
    queries = materialize(
        nonzero_factors.select(roles.item, unit_vector("features", rank)).toDF(
            "query", "features"
        )
    )
    # Among items with identical unit vectors, only the lowest k + 1 ids can be returned as neighbours.
    items = materialize(
        first_k(queries.toDF("item", "features"), ["features"], ["item"], k + 1).drop(
            "place"
        )
    )
    results = search(
        queries,
        items,
        rank,
        k,
        queries.selectExpr("query", "query AS item"),
        cell_size,
        recall,
    )
    return places(results).toDF(
        roles.item, "place", f"similar_{roles.item}", "similarity"
    )


def _get_excluded_pairs(interactions: DataFrame, roles: Roles) -> DataFrame:
    return (
        filter_not_null(interactions, *roles.pair)
        .select(*roles.pair)
        .toDF("query", "item")
    )


def _build_search_inputs(
    model: FactorModel, interactions: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    queries = model.users.withColumnRenamed(model.roles.user, "query")
    return (
        queries,
        model.items.withColumnRenamed(model.roles.item, "item"),
        _get_excluded_pairs(interactions, model.roles),
    )


def _restore_column_names(results: DataFrame, roles: Roles) -> DataFrame:
    return results.withColumnsRenamed({"query": roles.user, "item": roles.item})
