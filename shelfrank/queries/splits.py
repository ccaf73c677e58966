"""Sample users and split interactions into train, validation and test sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfrank.operators import profiling, sampling, splitting
from shelfrank.operators.activity import filter_by_users
from shelfrank.operators.splitting import HoldOut, KFold
from shelfrank.plans import subsets
from shelfrank.queries import sql_parts as sql
from shelfrank.queries.catalog import table, table_path
from shelfrank.sources.scratch import create_scratch_folder
from shelfrank.sources.tables import read_table

_IS_LISTED = "EXISTS (SELECT 1 FROM study_users WHERE study_users.user_id = interactions.user_id)"
_VERY_ACTIVE_ROWS = "(SELECT * FROM interactions QUALIFY count(user_id) OVER (PARTITION BY user_id) >= 500)"


def listed_user_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all interactions for the users in ``study_users``."""
    return filter_by_users(
        table(spark, data_dir, "interactions"), table(spark, data_dir, "study_users")
    )


LISTED_USER_ROWS_SQL = f"SELECT * FROM interactions WHERE {_IS_LISTED}"


def sample_listed_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all interactions for a 25% sample of the users in ``study_users``."""
    study_users_df = table(spark, data_dir, "study_users")
    return sampling.sample_listed(
        table(spark, data_dir, "interactions"), study_users_df, fraction=0.25
    )


SAMPLE_LISTED_USERS_SQL = (
    f"SELECT * FROM interactions WHERE {_IS_LISTED} AND {sql.SAMPLE_DRAW} < 0.25"
)


def sample_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all interactions for a deterministic 1% sample of users."""
    return sampling.sample_users(table(spark, data_dir, "interactions"), fraction=0.01)


SAMPLE_ALL_USERS_SQL = (
    f"SELECT * FROM interactions WHERE user_id IS NOT NULL AND {sql.SAMPLE_DRAW} < 0.01"
)


def build_user_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back the modelling subset: a 25% sample of the users with at least 500 rows."""
    output_path = f"{create_scratch_folder(spark)}/subset"
    subsets.build_subset(
        spark,
        table_path(data_dir, "interactions"),
        output_path,
        threshold=500,
        fraction=0.25,
    )
    return read_table(spark, output_path)


BUILD_USER_SUBSET_SQL = (
    f"SELECT * FROM {_VERY_ACTIVE_ROWS} WHERE {sql.SAMPLE_DRAW} < 0.25"
)


def nested_subset_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write nested 1%, 10%, 25% and 100% samples of the users with at least 500 rows and return their sizes."""
    output_path = f"{create_scratch_folder(spark)}/subsets"
    return subsets.build_nested_subsets(
        spark, table_path(data_dir, "interactions"), output_path, 500, [1, 10, 25, 100]
    )


NESTED_SUBSET_SIZES_SQL = f"""
SELECT sample_pct, count(DISTINCT user_id) AS n_users, count(user_id) AS n_rows,
       count(DISTINCT book_id) AS n_books
FROM (VALUES (1), (10), (25), (100)) AS sizes(sample_pct)
LEFT JOIN {_VERY_ACTIVE_ROWS} ON {sql.SAMPLE_DRAW} < sample_pct / 100
GROUP BY sample_pct
"""


def seeded_shuffle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a ``place`` column with each interaction's position in a seeded random order."""
    return sampling.shuffle_rows(table(spark, data_dir, "interactions"))


def partition_users_by_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user to a group: 60% 'train', 20% 'val' and 20% 'test'."""
    return splitting.assign_groups(
        table(spark, data_dir, "interactions"), {"train": 0.6, "val": 0.2, "test": 0.2}
    )


PARTITION_USERS_BY_WEIGHT_SQL = (
    f"SELECT user_id, {sql.USER_GROUP} AS user_group FROM {sql.ACTIVITY}"
)


def hold_out_listed_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag about half of each study user's interactions as ``held_out``."""
    return splitting.hold_out(
        table(spark, data_dir, "interactions"), table(spark, data_dir, "study_users")
    )


HOLD_OUT_LISTED_USERS_SQL = f"""
SELECT *, {_IS_LISTED} AND {sql.HELD_OUT} AS held_out FROM interactions WHERE user_id IS NOT NULL
"""


def alternating_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each user's interactions into odd and even halves by row number, ordered by book id."""
    return splitting.split_alternating_rows(table(spark, data_dir, "interactions"))


ALTERNATING_SPLIT_SQL = """
SELECT *, row_number() OVER (
           PARTITION BY user_id
           ORDER BY book_id NULLS FIRST, is_read NULLS FIRST, rating NULLS FIRST, is_reviewed NULLS FIRST
       ) AS row_no,
       CASE WHEN row_no % 2 = 0 THEN 'even' ELSE 'odd' END AS half
FROM interactions WHERE user_id IS NOT NULL
"""


def train_val_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the train, validation and test sets to separate directories and read them back with split labels."""
    return subsets.store_split(
        spark,
        table_path(data_dir, "interactions"),
        f"{create_scratch_folder(spark)}/sets",
    )


TRAIN_VAL_TEST_SPLIT_SQL = (
    f"SELECT *, {sql.SPLIT} AS split FROM interactions WHERE user_id IS NOT NULL"
)


def kfold_split_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label interactions for 4-fold cross-validation by user, with one fixed test group."""
    return KFold(folds=4).label(table(spark, data_dir, "interactions"))


KFOLD_SPLIT_BY_USER_SQL = f"""
SELECT *, {sql.FOLD} AS fold_no, {sql.HELD_OUT} AS held_out FROM interactions WHERE user_id IS NOT NULL
"""


def fold_set_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size and mean rating of each fold's train, validation, test and refit sets, to check balance."""
    return profiling.fold_sizes(table(spark, data_dir, "interactions"), KFold(folds=4))


FOLD_SET_SIZES_SQL = f"""
WITH ratings AS (
    SELECT *, CASE WHEN {sql.HELD_OUT} THEN {sql.FOLD} END AS held_for FROM interactions WHERE {sql.IS_COMPLETE_RATING}
),
folds AS (SELECT range::INT AS fold_no FROM range(4)),
members AS (
    SELECT *, unnest(CASE held_for WHEN -1 THEN ['test'] WHEN fold_no THEN ['val', 'refit']
                                   ELSE ['train', 'refit'] END) AS set_name
    FROM ratings, folds
)
SELECT fold_no, set_name, count(rating) AS n_rows, count(DISTINCT user_id) AS n_users,
       count(DISTINCT book_id) AS n_books, avg(rating) AS mean_rating
FROM (SELECT fold_no, unnest(['train', 'val', 'test', 'refit']) AS set_name FROM folds)
LEFT JOIN members USING (fold_no, set_name)
GROUP BY fold_no, set_name
"""


def cold_start_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count validation and test rows that scoring would drop because their user or book is not in the train set."""
    return profiling.cold_starts(
        HoldOut().label(table(spark, data_dir, "interactions"))
    )


COLD_START_REPORT_SQL = f"""
WITH labelled AS {sql.SPLIT_RATINGS},
held AS (
    SELECT *, user_id IN (SELECT user_id FROM labelled WHERE split = 'train') AS warm_user,
           book_id IN (SELECT book_id FROM labelled WHERE split = 'train') AS warm_book
    FROM labelled
)
SELECT split, count(user_id) AS n_rows,
       count(*) FILTER (warm_user AND warm_book) AS n_scorable,
       count(*) FILTER (NOT warm_user AND warm_book) AS n_cold_user,
       count(*) FILTER (warm_user AND NOT warm_book) AS n_cold_book,
       count(*) FILTER (NOT warm_user AND NOT warm_book) AS n_cold_both,
       count(DISTINCT user_id) - count(DISTINCT user_id) FILTER (warm_user AND warm_book) AS n_users_lost
FROM (VALUES ('val'), ('test')) AS splits(split) LEFT JOIN held USING (split)
GROUP BY split
"""
