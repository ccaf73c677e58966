"""Column roles, table schemas and fail-fast input validation."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    DataType,
    IntegerType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INT32_MIN, INT32_MAX = -(2**31), 2**31 - 1
MIN_RATING, MAX_RATING = 0, 5


@dataclass(frozen=True)
class Roles:
    """Names of the user, item, rating and prediction columns."""

    user: str = "user_id"
    item: str = "book_id"
    rating: str = "rating"
    prediction: str = "prediction"

    @property
    def pair(self) -> list[str]:
        """The user and item columns, which form the key of the rating matrix."""
        return [self.user, self.item]

    @property
    def sides(self) -> dict[str, str]:
        """The id column for each side of the matrix, keyed by the label used in reports."""
        return {"user": self.user, "book": self.item}


BOOKS = Roles()


def _fields(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


MEASURES = ("is_read", "rating", "is_reviewed")
INTERACTION_COLUMNS = (*BOOKS.pair, *MEASURES)

INTERACTIONS_SCHEMA = StructType(
    _fields(LongType(), *BOOKS.pair) + _fields(IntegerType(), *MEASURES)
)
TEXT_INTERACTIONS_SCHEMA = StructType(
    _fields(StringType(), *BOOKS.pair) + _fields(IntegerType(), *MEASURES)
)
CHANGES_SCHEMA = StructType(
    [
        StructField("change_id", LongType()),
        StructField("changed_at", TimestampNTZType()),
        *INTERACTIONS_SCHEMA,
    ]
)
LINES_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("raw_line", StringType()),
    ]
)


def require_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return ``df``, or raise ``ValueError`` listing any missing columns."""
    actual_columns = df.columns
    missing_columns = [name for name in columns if name not in actual_columns]
    if missing_columns:
        raise ValueError(
            f"missing columns {missing_columns}; the table has {actual_columns}"
        )
    return df


def require_integers(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return ``df``, or raise ``ValueError`` unless all the given columns exist and have an integer type."""
    columns = list(columns)
    schema = require_columns(df, columns).schema
    non_integer_columns = [
        name for name in columns if not isinstance(schema[name].dataType, IntegralType)
    ]
    if non_integer_columns:
        raise ValueError(
            f"columns {non_integer_columns} must hold integers; the table is {schema.simpleString()}"
        )
    return df


def require_positive(**counts: int) -> None:
    """Raise ``ValueError`` unless every argument is a positive integer."""
    for name, value in counts.items():
        if isinstance(value, bool) or not isinstance(value, int) or value < 1:
            raise ValueError(f"{name} must be a positive integer, not {value!r}")


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in order and cast them to their declared types."""
    require_columns(df, schema.names)
    return df.select(*(col(field.name).cast(field.dataType) for field in schema))


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return df.where(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def filter_complete_ratings(df: DataFrame, roles: Roles = BOOKS) -> DataFrame:
    """Keep the rows usable for training: those with a non-null user, item and rating."""
    columns = [*roles.pair, roles.rating]
    return filter_not_null(require_columns(df, columns), *columns)
