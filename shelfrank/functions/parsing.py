"""Strict parsing of CSV and JSON lines.

Spark's casts accept padding, decimals and quoted numbers, and its JSON parser stops reading after
the first value. These expressions are stricter: a malformed field becomes null rather than a
plausible value, and the other fields in the line are unaffected.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    from_csv,
    from_json,
    get,
    get_json_object,
    lit,
    nullif,
    regexp_count,
    regexp_extract,
    regexp_replace,
    schema_of_variant,
    trim,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

# Quotes are escaped by doubling and whitespace is preserved, on both read and write.
CSV_DIALECT = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "maxColumns": str(2**20),
}

_INTEGER = r"\A[+-]?[0-9]+\z"
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_RECORD = (
    "struct<user_id: variant, book_id: variant, is_read: variant, rating: variant,"
    " review_text_incomplete: variant, _end_of_line: string>"
)


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only spaces."""
    return trim(line) == ""


def to_string_schema(schema: StructType) -> StructType:
    """Return the schema with all columns typed as strings, for reading raw fields before validation."""
    return StructType([StructField(name, StringType()) for name in schema.names])


def parse_csv_line(line: Column, schema: StructType) -> Column:
    """Parse a CSV line into a struct of strings, mapped to the schema's columns by position."""
    return from_csv(line, to_string_schema(schema).simpleString(), CSV_DIALECT)


def count_csv_fields(line: Column) -> Column:
    """Count the fields in a CSV line, ignoring commas inside double quotes."""
    return regexp_count(regexp_replace(line, '"[^"]*"', ""), lit(",")) + 1


def cast_csv_field(text: Column, field: StructField) -> Column:
    """Cast a CSV field, or return null if invalid. Integers must be optionally signed digits that fit the type."""
    if isinstance(field.dataType, IntegralType):
        text = when(text.rlike(_INTEGER), text)
    return text.try_cast(field.dataType).alias(field.name)


def parse_json_record(line: Column) -> Column:
    """Parse the interaction fields from a line, or return null unless it is exactly one JSON object.

    The line is wrapped in an array, followed by a sentinel element containing the line's checksum.
    The sentinel is parsed as the second element only if the line has no trailing content.
    """
    checksum = xxhash64(line).cast("string")
    wrapped = concat(lit("["), line, lit(',{"_end_of_line":"'), checksum, lit('"}]'))
    parsed = array(from_json(wrapped, f"array<{_JSON_RECORD}>", _STRICT_JSON))
    valid = F.filter(parsed, lambda values: get(values, 1)["_end_of_line"] == checksum)
    return get(get(valid, 0), 0)


def extract_interaction_columns(record: Column, line: Column) -> list[Column]:
    """Extract the five interaction columns from a ``parse_json_record`` result. Type mismatches are read as null."""

    def get_json_type(name: str) -> Column:
        return schema_of_variant(record[name])

    def extract_value(name: str, json_type: str, data_type: str) -> Column:
        return when(get_json_type(name) == json_type, record[name].try_cast(data_type))

    def extract_id(name: str) -> Column:
        # For numbers beyond 64 bits, only the JSON text shows whether the value is an integer.
        raw_digits = regexp_extract(get_json_object(line, f"$.{name}"), _INTEGER, 0)
        text = when(
            get_json_type(name).isin("STRING", "BIGINT"), record[name].cast("string")
        ).otherwise(raw_digits)
        return nullif(text, lit("")).alias(name)

    review = extract_value("review_text_incomplete", "STRING", "string")
    return [
        extract_id("user_id"),
        extract_id("book_id"),
        extract_value("is_read", "BOOLEAN", "boolean").cast("int").alias("is_read"),
        extract_value("rating", "BIGINT", "int").alias("rating"),
        when(review != "", 1).otherwise(0).alias("is_reviewed"),
    ]
