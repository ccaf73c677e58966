"""Queries for scoring, recommending with, evaluating and updating the served model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfrank.operators import recommending
from shelfrank.operators.cooccurrence import find_cooccurring_items
from shelfrank.operators.errors import top_k_errors
from shelfrank.operators.splitting import HoldOut
from shelfrank.operators.updating import continue_training, fold_in_users
from shelfrank.plans import exports, promotion
from shelfrank.plans.models import SavedModel, train_model
from shelfrank.queries import sql_parts as sql
from shelfrank.queries.catalog import served_model, served_model_path, table, table_path
from shelfrank.schema import filter_complete_ratings
from shelfrank.sources.scratch import materialize, create_scratch_folder

_PLACED_CANDIDATES = f"""(
    SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY score DESC, book_id))::INT AS place,
           book_id, score
    FROM (SELECT user_id, book_id, {sql.DOT_PRODUCT} AS score FROM user_factors, book_factors)
    ANTI JOIN interactions USING (user_id, book_id)
)"""


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a rating for each stored interaction whose user and book are both in the model."""
    return served_model(spark, data_dir).score(table(spark, data_dir, "interactions"))


SCORE_WITH_SAVED_MODEL_SQL = f"""
SELECT {sql.FIVE_COLUMNS}, {sql.DOT_PRODUCT}::FLOAT AS prediction FROM interactions {sql.JOIN_FACTORS}
"""


def evaluate_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the model's top-10 error metrics on the current validation and test sets without refitting."""
    holdout_df = (
        HoldOut()
        .label(filter_complete_ratings(table(spark, data_dir, "interactions")))
        .where("split != 'train'")
    )
    scored_df = served_model(spark, data_dir).score(
        holdout_df.drop("is_read", "is_reviewed"), data_type="double"
    )
    scored_df = materialize(scored_df)
    metrics_df = (
        scored_df.groupBy("split")
        .count()
        .join(top_k_errors(scored_df, 10, ["split"]), "split")
    )
    return metrics_df.selectExpr(
        "split", "count AS n_scored", "n_rows AS n_top", "rmse", "mae", "r2"
    )


EVALUATE_SAVED_MODEL_SQL = f"""
SELECT split, max(n_scored) AS n_scored, count(*) AS n_top, {sql.RMSE}, {sql.MAE}, {sql.R2}
FROM (
    SELECT split, rating, {sql.DOT_PRODUCT} AS prediction, count(*) OVER (PARTITION BY split) AS n_scored
    FROM {sql.SPLIT_RATINGS} {sql.JOIN_FACTORS} WHERE split <> 'train'
    QUALIFY rank() OVER (PARTITION BY split, user_id ORDER BY prediction DESC) <= 10
)
GROUP BY split
"""


def recommend_top_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the 10 highest-scoring unseen books in the catalogue to each user in the model."""
    return recommending.recommend(
        served_model(spark, data_dir), table(spark, data_dir, "interactions"), k=10
    )


RECOMMEND_TOP_BOOKS_SQL = f"SELECT * FROM {_PLACED_CANDIDATES} WHERE place <= 10"


def approx_recommend_top_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the approximate top 10 unseen books per user, for when exact search is too expensive."""
    model = served_model(spark, data_dir)
    interactions_df = table(spark, data_dir, "interactions")
    return recommending.recommend(
        model, interactions_df, k=10, recall=recommending.APPROXIMATE_RECALL
    )


def approx_similar_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each book's 10 approximate nearest neighbours by cosine similarity of their factors."""
    return recommending.similar_items(table(spark, data_dir, "book_factors"), k=10)


def also_liked_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each book's top 10 related books by Jaccard similarity of the users who rated them 4 or 5 stars."""
    return find_cooccurring_items(
        table(spark, data_dir, "interactions").where("rating IN (4, 5)"),
        k=10,
        min_shared=2,
    )


ALSO_LIKED_BOOKS_SQL = f"""
WITH likes AS (
    SELECT *, count(*) OVER (PARTITION BY book_id) AS n_fans
    FROM (SELECT DISTINCT user_id, book_id FROM interactions WHERE {sql.HAS_PAIR} AND rating IN (4, 5))
),
pairs AS (
    SELECT a.book_id, b.book_id AS other_book_id, count(*) AS n_shared,
           count(*) / (a.n_fans + b.n_fans - count(*)) AS similarity
    FROM likes AS a JOIN likes AS b ON a.user_id = b.user_id AND a.book_id <> b.book_id
    GROUP BY a.book_id, b.book_id, a.n_fans, b.n_fans HAVING count(*) >= 2
)
SELECT book_id, (row_number() OVER (PARTITION BY book_id ORDER BY similarity DESC, other_book_id))::INT AS place,
       other_book_id, n_shared, similarity
FROM pairs QUALIFY place <= 10
"""


def catalogue_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, MAP and NDCG at 500 over the full catalogue, with later interactions as ground truth."""
    interactions_df = table(spark, data_dir, "interactions")
    changes_df = table(spark, data_dir, "interaction_changes")
    return recommending.catalogue_metrics(
        served_model(spark, data_dir), interactions_df, changes_df, k=500
    )


CATALOGUE_RANKING_METRICS_SQL = f"""
WITH relevant AS (
    SELECT *, (place <= 500)::INT AS hit, row_number() OVER (PARTITION BY user_id ORDER BY place) AS nth
    FROM {_PLACED_CANDIDATES} SEMI JOIN interaction_changes USING (user_id, book_id)
),
users AS (
    SELECT sum(hit) / 500 AS precision, sum(hit * nth / place) / least(500, count(*)) AS average_precision,
           sum(hit / ln(place + 1)) / sum(1 / ln(nth + 1)) FILTER (nth <= 500) AS ndcg
    FROM relevant GROUP BY user_id
)
SELECT count(*) AS n_users, avg(precision) AS precision_at_k, avg(average_precision) AS map_at_k,
       avg(ndcg) AS ndcg_at_k
FROM users
"""


def popular_books_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the 10 most popular unseen books to each user, ranked by distinct user count."""
    return recommending.recommend_popular_items(
        table(spark, data_dir, "interactions"), k=10
    )


POPULAR_BOOKS_BASELINE_SQL = f"""
WITH pairs AS (SELECT DISTINCT user_id, book_id FROM interactions WHERE {sql.HAS_PAIR}),
books AS (SELECT book_id, count(*) AS n_users FROM pairs GROUP BY book_id)
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY n_users DESC, book_id))::INT AS place,
       book_id, n_users
FROM (SELECT * FROM (SELECT DISTINCT user_id FROM pairs), books) ANTI JOIN pairs USING (user_id, book_id)
QUALIFY place <= 10
"""


def recommend_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend 10 books per stored user, falling back to popularity if their factors are missing or all zero."""
    interactions_df = table(spark, data_dir, "interactions")
    return recommending.recommend_or_popular(
        served_model(spark, data_dir), interactions_df, users=interactions_df, k=10
    )


RECOMMEND_WITH_FALLBACK_SQL = f"""
WITH users AS {sql.ACTIVITY},
tastes AS (SELECT user_id FROM users JOIN user_factors USING (user_id) WHERE list_max(features) > 0),
books AS (SELECT book_id, count(DISTINCT user_id) AS n_users FROM interactions WHERE {sql.HAS_PAIR} GROUP BY book_id)
SELECT user_id, place, book_id, 'model' AS basis FROM ({RECOMMEND_TOP_BOOKS_SQL}) SEMI JOIN tastes USING (user_id)
UNION ALL
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY n_users DESC, book_id))::INT AS place,
       book_id, 'popularity'
FROM (FROM (FROM users ANTI JOIN tastes USING (user_id)), books) ANTI JOIN interactions USING (user_id, book_id)
QUALIFY place <= 10
"""


def recommendation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report catalogue coverage of the top-10 recommendations by popularity bucket, to detect low diversity."""
    interactions_df = table(spark, data_dir, "interactions")
    return recommending.exposure_by_popularity(
        served_model(spark, data_dir), interactions_df, k=10
    )


RECOMMENDATION_EXPOSURE_SQL = f"""
SELECT CASE WHEN n_users > 0 THEN rpad('1', length(n_users::VARCHAR)::INT, '0')::BIGINT ELSE 0 END AS min_users,
       count(DISTINCT book_id) AS n_books, count(DISTINCT book_id) FILTER (place > 0) AS n_recommended,
       count(place) AS n_places
FROM book_factors
LEFT JOIN (SELECT book_id, count(DISTINCT user_id) AS n_users FROM interactions GROUP BY book_id) USING (book_id)
LEFT JOIN ({RECOMMEND_TOP_BOOKS_SQL}) USING (book_id)
GROUP BY min_users
"""


def recommend_for_text_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a rank-5 model on the genre extract, then return each user's top 10 unseen books with string ids."""
    input_path = table_path(data_dir, "genre_interactions")
    model = train_model(
        spark,
        input_path,
        f"{create_scratch_folder(spark)}/model",
        rank=5,
        reg_param=0.1,
    )
    ratings_df = filter_complete_ratings(table(spark, data_dir, "genre_interactions"))
    return recommending.cast_scores_to_float(
        recommending.recommend(model, ratings_df, k=10)
    )


def fold_in_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute factors for users in the change feed who are missing from the model, without retraining."""
    return fold_in_users(
        served_model(spark, data_dir),
        _read_distinct_rating_changes(spark, data_dir),
        reg_param=0.1,
    )


def fold_in_new_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute factors for change feed books missing from the model, so they can be recommended immediately."""
    transposed_model = served_model(spark, data_dir).transposed()
    return fold_in_users(
        transposed_model, _read_distinct_rating_changes(spark, data_dir), reg_param=0.1
    )


def _read_distinct_rating_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        table(spark, data_dir, "interaction_changes")
        .select("change_id", "user_id", "book_id", "rating")
        .distinct()
    )


def refresh_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm-start five iterations from the served user factors, save a new model and return per-iteration error."""
    ratings_df = table(spark, data_dir, "interactions")
    user_factors_df = table(spark, data_dir, "user_factors")
    model, history_df = continue_training(
        ratings_df, user_factors_df, rank=10, reg_param=0.1, iterations=5
    )
    SavedModel(spark, f"{create_scratch_folder(spark)}/model").save(model)
    return history_df.withColumnRenamed("iteration", "round_no")


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the served model with a retrained one on changes since 2024-03-18 and select which to serve."""
    input_paths = table_path(data_dir, "interactions"), table_path(
        data_dir, "interaction_changes"
    )
    output_paths = (
        served_model_path(spark, data_dir),
        f"{create_scratch_folder(spark)}/history",
    )
    return promotion.retrain_and_promote(
        spark, *input_paths, *output_paths, cut_off="2024-03-18", rank=10, reg_param=0.1
    )


def export_standard_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the served model in Spark ALS format, reload it and map its factors back to the original ids."""
    return exports.export_model(
        spark,
        served_model_path(spark, data_dir),
        f"{create_scratch_folder(spark)}/export",
    )


EXPORT_STANDARD_MODEL_SQL = """
SELECT side, id, (row_number() OVER (PARTITION BY side ORDER BY id) - 1)::INT AS model_index, features
FROM (SELECT 'user' AS side, user_id AS id, features FROM user_factors
      UNION ALL SELECT 'book', book_id, features FROM book_factors)
"""
