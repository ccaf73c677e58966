"""Read, write and validate interaction CSVs: a header line, then five fields mapped to the schema by position."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    inline,
    lit,
    raise_error,
    when,
)
from pyspark.sql.types import StructField, StructType

from shelfrank.functions.parsing import (
    CSV_DIALECT,
    to_string_schema,
    parse_csv_line,
    count_csv_fields,
    is_blank,
    cast_csv_field,
)
from shelfrank.schema import INTERACTIONS_SCHEMA
from shelfrank.sources.lines import scan_text_without_headers, write_text

# Validation results for data lines, in order of precedence.
VERDICTS = ("blank", "wrong_width", "bad_value", "incomplete", "clean")


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType = INTERACTIONS_SCHEMA,
    strict: bool = False,
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV files, skipping blank lines and each file's first line regardless of its content.

    Missing or malformed fields become null and extra fields are ignored; if ``strict``, they fail the
    job. ``multi_line`` allows quoted line breaks in string ids. It uses Spark's CSV reader, which
    reads each file in a single task and treats the first non-empty line as the header.
    """

    def cast_field(field: StructField) -> Column:
        raw_value = col(field.name)
        typed_value = cast_csv_field(raw_value, field)
        if not strict:
            return typed_value
        parse_error = raise_error(concat(lit(f"malformed {field.name}: "), raw_value))
        return coalesce(typed_value, when(raw_value.isNotNull(), parse_error)).alias(
            field.name
        )

    if multi_line:
        options = {
            "header": True,
            "multiLine": True,
            "mode": "FAILFAST" if strict else "PERMISSIVE",
            **CSV_DIALECT,
        }
        return (
            spark.read.schema(to_string_schema(schema))
            .options(**options)
            .csv(path)
            .select(*map(cast_field, schema))
        )

    line = col("raw_line")
    fields = parse_csv_line(line, schema)
    if strict:
        parse_error = raise_error(concat(lit("malformed line: "), line))
        fields = when(count_csv_fields(line) == len(schema), fields).otherwise(
            parse_error
        )
    lines_df = scan_text_without_headers(spark, path).where(~is_blank(line))
    return lines_df.select(inline(array(fields))).select(*map(cast_field, schema))


def write_csv(df: DataFrame, path: str) -> None:
    """Write a folder of CSV files with headers, overwriting any existing output."""
    df.write.options(header=True, **CSV_DIALECT).csv(path, mode="overwrite")


def filter_data_lines(lines_df: DataFrame) -> DataFrame:
    """Drop headers and blank lines from a table of numbered lines."""
    return lines_df.where((col("line_no") != 1) & ~is_blank(col("raw_line")))


def parse_csv_lines(
    lines_df: DataFrame, schema: StructType = INTERACTIONS_SCHEMA
) -> DataFrame:
    """Parse a table or stream of numbered lines as ``read_csv`` does, keeping each row's ``line_id``."""
    parsed_df = filter_data_lines(lines_df).select(
        "line_id", inline(array(parse_csv_line(col("raw_line"), schema)))
    )
    return parsed_df.select(
        "line_id", *(cast_csv_field(col(field.name), field) for field in schema)
    )


def unpack_csv(
    lines_df: DataFrame, path: str, schema: StructType = INTERACTIONS_SCHEMA
) -> None:
    """Write archived non-header lines unchanged to a new folder of CSV files, adding a header to each file."""
    write_text(lines_df.where(col("line_no") != 1), path, header=",".join(schema.names))


def validate_csv_lines(
    lines_df: DataFrame, schema: StructType = INTERACTIONS_SCHEMA
) -> DataFrame:
    """Add a ``verdict`` column to numbered lines: 'good_header', 'bad_header' or one of ``VERDICTS``."""
    line = col("raw_line")
    raw_values = [col("_fields")[field.name] for field in schema]
    n_empty = sum(raw_value.isNull().cast("int") for raw_value in raw_values)
    n_null = sum(
        cast_csv_field(raw_value, field).isNull().cast("int")
        for raw_value, field in zip(raw_values, schema)
    )
    header_verdict = when(line == ",".join(schema.names), "good_header").otherwise(
        "bad_header"
    )
    verdict = (
        when(col("line_no") == 1, header_verdict)
        .when(is_blank(line), "blank")
        .when(count_csv_fields(line) != len(schema), "wrong_width")
        .when(n_null > n_empty, "bad_value")
        .when(n_empty > 0, "incomplete")
        .otherwise("clean")
    )
    parsed_df = lines_df.withColumn(
        "_fields", explode(array(parse_csv_line(line, schema)))
    )
    return parsed_df.withColumn("verdict", verdict).drop("_fields")
