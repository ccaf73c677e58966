"""Evaluate models using their stored predictions on holdout data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfrank.functions.numbers import is_finite
from shelfrank.operators import errors, ranking
from shelfrank.operators.topk import top_k_with_ties
from shelfrank.queries import sql_parts as sql
from shelfrank.queries.catalog import table
from shelfrank.schema import filter_not_null

_MODEL = ["model_path"]

_JUDGED_ROWS = f"(SELECT * FROM predictions WHERE {sql.IS_COMPLETE_RATING} AND isfinite(prediction))"
_DISTINCT_BOOKS = f"""(
    SELECT model_path, user_id, book_id, max(rating) AS rating, max(prediction) AS prediction
    FROM {_JUDGED_ROWS} GROUP BY model_path, user_id, book_id
)"""
_RANKED_BOOKS = f"""(
    SELECT *, row_number() OVER (PARTITION BY model_path, user_id ORDER BY prediction DESC, book_id) AS place,
           rank() OVER (PARTITION BY model_path, user_id ORDER BY prediction DESC) AS prediction_rank,
           rank() OVER (PARTITION BY model_path, user_id ORDER BY rating DESC) AS rating_rank
    FROM {_DISTINCT_BOOKS}
)"""
_USER_METRICS = f"""(
    SELECT model_path, user_id, top_k, count(*) AS n_books,
           count(*) FILTER (rating_rank <= top_k) AS n_relevant,
           count(*) FILTER (hit) / top_k AS precision_at_k,
           sum(hit::INT * hits_so_far / place) / least(top_k, n_relevant) AS average_precision,
           sum(hit::INT / ln(place + 1))
               / list_sum([1 / ln(p + 1) FOR p IN generate_series(1, least(top_k, n_relevant))]) AS ndcg_at_k
    FROM (
        SELECT *, place <= top_k AND rating_rank <= top_k AS hit,
               sum(hit::INT) OVER (PARTITION BY model_path, user_id, top_k ORDER BY place) AS hits_so_far
        FROM {_RANKED_BOOKS}, (VALUES (5), (10), (100), (500)) AS cutoffs(top_k)
    )
    GROUP BY model_path, user_id, top_k
)"""


def top_k_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 rows by prediction for each model and user, including ties."""
    predictions = filter_not_null(
        table(spark, data_dir, "predictions"), "book_id"
    ).where(is_finite("prediction"))
    predictions = predictions.select("model_path", "user_id", "book_id", "prediction")
    return top_k_with_ties(
        predictions, ["model_path", "user_id"], "prediction", 10, "prediction_rank"
    )


TOP_K_PREDICTED_SQL = f"""
SELECT model_path, user_id, book_id, prediction,
       (rank() OVER (PARTITION BY model_path, user_id ORDER BY prediction DESC))::INT AS prediction_rank
FROM predictions WHERE {sql.HAS_PAIR} AND isfinite(prediction) QUALIFY prediction_rank <= 10
"""


def top_k_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 10 interactions by rating, including ties. Ranking metrics define relevance this way."""
    ratings = filter_not_null(table(spark, data_dir, "interactions"), "book_id").select(
        "user_id", "book_id", "rating"
    )
    return top_k_with_ties(ratings, ["user_id"], "rating", 10, "rating_rank")


TOP_K_RATED_SQL = f"""
SELECT user_id, book_id, rating, (rank() OVER (PARTITION BY user_id ORDER BY rating DESC))::INT AS rating_rank
FROM interactions WHERE {sql.IS_COMPLETE_RATING} QUALIFY rating_rank <= 10
"""


def paired_book_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 books by prediction and by actual rating for each model and user, including ties."""
    return ranking.predicted_and_actual_lists(
        table(spark, data_dir, "predictions"), 10, _MODEL
    )


PAIRED_BOOK_LISTS_SQL = f"""
SELECT model_path, user_id,
       list(book_id ORDER BY place) FILTER (prediction_rank <= 10) AS predicted_books,
       list(book_id ORDER BY rating DESC, book_id) FILTER (rating_rank <= 10) AS actual_books
FROM {_RANKED_BOOKS} GROUP BY model_path, user_id
"""


def precision_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision@500 per model, and count the users with too few books to distinguish models."""
    metrics = ranking.ranking_metrics(
        table(spark, data_dir, "predictions"), 500, _MODEL
    )
    return metrics.select("model_path", "n_users", "n_short_users", "precision_at_k")


PRECISION_AT_K_SQL = f"""
SELECT model_path, count(*) AS n_users, count(*) FILTER (n_books <= 500) AS n_short_users,
       avg(precision_at_k) AS precision_at_k
FROM {_USER_METRICS} WHERE top_k = 500 GROUP BY model_path
"""


def mean_average_precision_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean average precision (MAP@10) per model."""
    metrics = ranking.ranking_metrics(table(spark, data_dir, "predictions"), 10, _MODEL)
    return metrics.select("model_path", "n_users", "map_at_k")


MEAN_AVERAGE_PRECISION_AT_K_SQL = f"""
SELECT model_path, count(*) AS n_users, avg(average_precision) AS map_at_k
FROM {_USER_METRICS} WHERE top_k = 10 GROUP BY model_path
"""


def ndcg_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute normalised discounted cumulative gain (NDCG@10) per model, using binary relevance."""
    metrics = ranking.ranking_metrics(table(spark, data_dir, "predictions"), 10, _MODEL)
    return metrics.select("model_path", "n_users", "ndcg_at_k")


NDCG_AT_K_SQL = f"""
SELECT model_path, count(*) AS n_users, avg(ndcg_at_k) AS ndcg_at_k
FROM {_USER_METRICS} WHERE top_k = 10 GROUP BY model_path
"""


def ranking_metrics_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-user precision, average precision and NDCG at k=10, to find where a model underperforms."""
    return ranking.user_metrics(
        table(spark, data_dir, "predictions"), [10], _MODEL
    ).drop("top_k", "n_hits")


RANKING_METRICS_PER_USER_SQL = (
    f"SELECT * EXCLUDE (top_k) FROM {_USER_METRICS} WHERE top_k = 10"
)


def ranking_metrics_by_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, MAP and NDCG at k=5, 10, 100 and 500, to choose a cutoff that distinguishes the models."""
    user_metrics = ranking.user_metrics(
        table(spark, data_dir, "predictions"), [5, 10, 100, 500], _MODEL
    )
    return ranking.mean_metrics(user_metrics, ["model_path", "top_k"]).drop("n_users")


RANKING_METRICS_BY_CUTOFF_SQL = f"""
SELECT model_path, top_k, avg(precision_at_k) AS precision_at_k, avg(average_precision) AS map_at_k,
       avg(ndcg_at_k) AS ndcg_at_k
FROM {_USER_METRICS} GROUP BY model_path, top_k
"""


def precision_confidence_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision@10 per model, with a 95% bootstrap confidence interval from 1,000 user resamples."""
    user_metrics = ranking.user_metrics(
        table(spark, data_dir, "predictions"), [10], _MODEL
    )
    return ranking.bootstrap_precision_interval(
        user_metrics, _MODEL, resamples=1000, confidence=0.95
    )


def top_k_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE, MAE and R-squared per model over each user's top 10 predictions."""
    return errors.top_k_errors(table(spark, data_dir, "predictions"), 10, _MODEL)


TOP_K_ERROR_METRICS_SQL = f"""
SELECT model_path, count(DISTINCT user_id) AS n_users, count(*) AS n_rows, {sql.RMSE}, {sql.MAE}, {sql.R2}
FROM (SELECT * FROM {_JUDGED_ROWS}
      QUALIFY rank() OVER (PARTITION BY model_path, user_id ORDER BY prediction DESC) <= 10)
GROUP BY model_path
"""


def error_by_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's error for light, regular and heavy users, to evaluate the activity thresholds."""
    predictions = table(spark, data_dir, "predictions")
    interactions = table(spark, data_dir, "interactions")
    return errors.errors_by_activity(predictions, interactions, [20, 500], _MODEL)


ERROR_BY_USER_ACTIVITY_SQL = f"""
SELECT model_path,
       CASE WHEN users.n_rows >= 500 THEN '500_plus' WHEN users.n_rows >= 20 THEN '20_to_499'
            ELSE 'under_20' END AS activity_band,
       count(DISTINCT user_id) AS n_users, count(*) AS n_rows, {sql.RMSE}, {sql.MAE}
FROM {_JUDGED_ROWS} LEFT JOIN {sql.ACTIVITY} AS users USING (user_id)
GROUP BY model_path, activity_band
"""


def error_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean prediction and RMSE per model and actual rating, and count predictions above the rating scale."""
    return errors.errors_by_rating(table(spark, data_dir, "predictions"), _MODEL)


ERROR_BY_RATING_SQL = f"""
SELECT model_path, rating, count(*) AS n_rows, count(*) FILTER (prediction > 5) AS n_above_scale,
       avg(prediction::DOUBLE) AS mean_prediction, {sql.RMSE}
FROM {_JUDGED_ROWS} GROUP BY model_path, rating
"""


def compare_models_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare models pairwise on the user-book pairs both scored, counting the users for whom each has lower error."""
    return errors.compare_models(table(spark, data_dir, "predictions"), "model_path")


COMPARE_MODELS_BY_USER_SQL = f"""
WITH cells AS (SELECT *, (rating - prediction::DOUBLE) ** 2 AS squared FROM {_DISTINCT_BOOKS}),
users AS (
    SELECT a.model_path AS model_a, b.model_path AS model_b, count(*) AS pairs,
           fsum(a.squared) AS squared_a, fsum(b.squared) AS squared_b
    FROM cells AS a JOIN cells AS b USING (user_id, book_id) WHERE a.model_path < b.model_path
    GROUP BY model_a, model_b, user_id
)
SELECT model_a, model_b, sum(pairs)::BIGINT AS n_pairs, count(*) AS n_users,
       sqrt(sum(squared_a) / n_pairs) AS rmse_a, sqrt(sum(squared_b) / n_pairs) AS rmse_b,
       count(*) FILTER (squared_b - squared_a > 1e-9) AS wins_a,
       count(*) FILTER (squared_a - squared_b > 1e-9) AS wins_b, n_users - wins_a - wins_b AS n_ties
FROM users GROUP BY model_a, model_b
"""
