"""Profile the size, quality and skew of the stored interactions, and the effect of activity thresholds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfrank.operators import activity, profiling, sketches
from shelfrank.queries import sql_parts as sql
from shelfrank.queries.catalog import table


def interaction_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows and rows with nulls, out-of-range values, ids beyond 32 bits or conflicting ratings."""
    return profiling.quality_report(table(spark, data_dir, "interactions"))


INTERACTION_QUALITY_REPORT_SQL = f"""
UNPIVOT (
    SELECT count(*) AS total,
           count(*) - count(user_id) AS null_user_id,
           count(*) - count(book_id) AS null_book_id,
           count(*) - count(is_read) AS null_is_read,
           count(*) - count(rating) AS null_rating,
           count(*) - count(is_reviewed) AS null_is_reviewed,
           count(*) FILTER (rating NOT BETWEEN 0 AND 5) AS bad_rating,
           count(*) FILTER (is_read NOT IN (0, 1) OR is_reviewed NOT IN (0, 1)) AS bad_flag,
           count(*) FILTER (greatest(user_id, book_id) > 2147483647
                            OR least(user_id, book_id) < -2147483648) AS wide_id,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM interactions)) AS repeated_row,
           (SELECT coalesce(sum(n), 0)::BIGINT
            FROM (SELECT count(*) AS n FROM interactions WHERE {sql.HAS_PAIR}
                  GROUP BY user_id, book_id HAVING count(DISTINCT rating) > 1)) AS conflicting_rating
    FROM interactions
) ON COLUMNS(*) INTO NAME check_name VALUE n_rows
"""


def rating_matrix_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact size and density of the user-book matrix."""
    return profiling.matrix_size(table(spark, data_dir, "interactions"))


RATING_MATRIX_SIZE_SQL = f"""
SELECT count(*) AS n_rows, count(DISTINCT user_id) AS n_users, count(DISTINCT book_id) AS n_books,
       count(DISTINCT (user_id, book_id)) FILTER ({sql.HAS_PAIR}) AS n_pairs,
       n_pairs / nullif(n_users * n_books, 0) AS density
FROM interactions
"""


def interactions_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, distinct books, reads, star ratings and reviews per user."""
    return activity.summarize_users(table(spark, data_dir, "interactions"))


INTERACTIONS_PER_USER_SQL = """
SELECT user_id, count(*) AS n_rows, count(DISTINCT book_id) AS n_books,
       count(*) FILTER (is_read = 1) AS n_read, count(*) FILTER (rating > 0) AS n_rated,
       count(*) FILTER (is_reviewed = 1) AS n_reviewed
FROM interactions WHERE user_id IS NOT NULL GROUP BY user_id
"""


def frequent_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users with at least 20 rows, enough to be modelled."""
    return activity.find_active_users(
        table(spark, data_dir, "interactions"), threshold=20
    )


FREQUENT_USERS_SQL = f"SELECT * FROM {sql.ACTIVITY} WHERE n_rows >= 20"


def active_user_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter interactions to users with more than 20 rows."""
    return activity.filter_active_users(
        table(spark, data_dir, "interactions"), threshold=20, strict=True
    )


ACTIVE_USER_ROWS_SQL = (
    "SELECT * FROM interactions QUALIFY count(user_id) OVER (PARTITION BY user_id) > 20"
)


def attrition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the percentage of users and rows removed by activity thresholds of 20 and 500."""
    return activity.attrition(
        activity.count_rows_per_id(table(spark, data_dir, "interactions"), "user_id"),
        [20, 500],
    )


ATTRITION_REPORT_SQL = f"""
SELECT *, (20000 * users_removed + n_users) // nullif(2 * n_users, 0) / 100 AS pct_users_removed,
       (20000 * rows_removed + n_rows) // nullif(2 * n_rows, 0) / 100 AS pct_rows_removed
FROM (
    SELECT threshold, count(user_id) AS n_users, coalesce(sum(users.n_rows), 0)::BIGINT AS n_rows,
           count(*) FILTER (users.n_rows < threshold) AS users_removed,
           coalesce(sum(users.n_rows) FILTER (users.n_rows < threshold), 0)::BIGINT AS rows_removed
    FROM (VALUES (20), (500)) AS thresholds(threshold) LEFT JOIN {sql.ACTIVITY} AS users ON true
    GROUP BY threshold
)
"""


def attrition_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users, rows and books retained at every possible activity threshold, to help choose one."""
    return activity.survival_curve(table(spark, data_dir, "interactions"))


ATTRITION_CURVE_SQL = f"""
WITH users AS {sql.ACTIVITY},
books AS (SELECT book_id, max(n_rows) AS n_rows FROM interactions JOIN users USING (user_id) GROUP BY book_id)
SELECT threshold,
       (SELECT count(*) FROM users WHERE n_rows >= threshold) AS users_kept,
       (SELECT sum(n_rows)::BIGINT FROM users WHERE n_rows >= threshold) AS rows_kept,
       (SELECT count(book_id) FROM books WHERE n_rows >= threshold) AS books_kept
FROM (SELECT DISTINCT n_rows AS threshold FROM users)
"""


def dense_core_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the k-core: the largest subset in which every user and every book has at least 20 rows."""
    return activity.filter_k_core(
        table(spark, data_dir, "interactions"), user_threshold=20, item_threshold=20
    )


def approx_matrix_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct user, book and pair counts for the stored table, the change feed and their union."""
    table_names = ("interactions", "interaction_changes")
    return sketches.estimate_sizes(
        {name: table(spark, data_dir, name) for name in table_names}
    )


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the row counts per user and per book, to choose thresholds and detect skew."""
    return sketches.activity_quantiles(
        table(spark, data_dir, "interactions"), [10, 25, 50, 75, 90, 99]
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return heavy hitters (users and books with at least 0.2% of all rows) and their estimated counts."""
    return sketches.find_heavy_hitters(
        table(spark, data_dir, "interactions"), share=0.002
    )
