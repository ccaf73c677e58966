"""Shared DuckDB SQL fragments for the SQL equivalents of the queries."""

from __future__ import annotations

FIVE_COLUMNS = "user_id, book_id, is_read, rating, is_reviewed"
HAS_PAIR = "user_id IS NOT NULL AND book_id IS NOT NULL"
IS_COMPLETE_RATING = f"{HAS_PAIR} AND rating IS NOT NULL"


def uniform(salt: str, *key_columns: str) -> str:
    """Build a SQL expression that hashes the salt and key columns to a uniform value in [0, 1), with seed 123."""
    concat_args = ", ':', ".join([f"'123:{salt}'", *key_columns])
    return (
        f"(concat('0x', md5(concat({concat_args}))[:8])::BIGINT / 4294967296::DOUBLE)"
    )


SAMPLE_DRAW = uniform("sample", "user_id")
SPLIT_DRAW = uniform("split", "user_id")
HELD_OUT = f"{uniform('holdout', 'user_id', 'book_id')} < 0.5"
USER_GROUP = f"CASE WHEN {SPLIT_DRAW} < 0.6 THEN 'train' WHEN {SPLIT_DRAW} < 0.8 THEN 'val' ELSE 'test' END"
SPLIT = f"CASE WHEN {HELD_OUT} THEN {USER_GROUP} ELSE 'train' END"
FOLD = f"CASE WHEN {SPLIT_DRAW} >= 0.8 THEN -1 ELSE floor(4 * {uniform('fold', 'user_id')})::INT END"

ACTIVITY = "(SELECT user_id, count(*) AS n_rows FROM interactions WHERE user_id IS NOT NULL GROUP BY user_id)"
SPLIT_RATINGS = (
    f"(SELECT *, {SPLIT} AS split FROM interactions WHERE {IS_COMPLETE_RATING})"
)
DISTINCT_CHANGES = "(SELECT DISTINCT * FROM interaction_changes)"
LATEST_CHANGES = f"""(
    SELECT {FIVE_COLUMNS}, change_id FROM interaction_changes WHERE {HAS_PAIR}
    QUALIFY row_number() OVER (
        PARTITION BY user_id, book_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
)"""

DOT_PRODUCT = (
    "list_dot_product(user_factors.features::DOUBLE[], book_factors.features::DOUBLE[])"
)
JOIN_FACTORS = "JOIN user_factors USING (user_id) JOIN book_factors USING (book_id)"

RMSE = "sqrt(avg((rating - prediction::DOUBLE) ** 2)) AS rmse"
MAE = "avg(abs(rating - prediction::DOUBLE)) AS mae"
R2 = "1 - avg((rating - prediction::DOUBLE) ** 2) / nullif(var_pop(rating), 0) AS r2"


def csv_integer(position: int) -> str:
    """Build a SQL expression that strictly parses ``fields[position]`` (1-based) of ``CSV_FIELDS`` as an integer."""
    field = f"fields[{position}]"
    data_type = "BIGINT" if position <= 2 else "INT"
    return f"CASE WHEN regexp_full_match({field}, '[+-]?[0-9]+') THEN TRY_CAST({field} AS {data_type}) END"


CSV_FIELDS = r"""(
    SELECT *, [regexp_replace(field, '^"(.*)"$', '\1')
               FOR field IN regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM csv_lines
)"""
CSV_ROWS = f"""(
    SELECT line_id, {csv_integer(1)} AS user_id, {csv_integer(2)} AS book_id, {csv_integer(3)} AS is_read,
           {csv_integer(4)} AS rating, {csv_integer(5)} AS is_reviewed
    FROM {CSV_FIELDS} WHERE line_no <> 1 AND trim(raw_line, ' ') <> ''
)"""


def json_text(field: str, *json_types: str) -> str:
    """Build a SQL expression that extracts a top-level field of ``record`` as a string.

    The expression is NULL if the field is empty or its type is not in ``json_types``.
    """
    type_predicate = f"json_type(record, '$.{field}') IN {list(json_types)}"
    return f"CASE WHEN {type_predicate} THEN nullif(json_extract_string(record, '$.{field}'), '') END"


JSON_RECORDS = f"""(
    SELECT line_id, file_name,
           {json_text("user_id", "VARCHAR", "BIGINT", "UBIGINT")} AS user_id,
           {json_text("book_id", "VARCHAR", "BIGINT", "UBIGINT")} AS book_id,
           ({json_text("is_read", "BOOLEAN")} = 'true')::INT AS is_read,
           TRY_CAST({json_text("rating", "BIGINT", "UBIGINT")} AS INT) AS rating,
           ({json_text("review_text_incomplete", "VARCHAR")} IS NOT NULL)::INT AS is_reviewed
    FROM (SELECT *, CASE WHEN json_valid(raw_line) THEN raw_line END AS record FROM json_lines)
    WHERE json_type(record) = 'OBJECT'
)"""
