"""Raw interactions as JSON lines, normalised to the five columns with text ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, when

from shelfrank.functions.parsing import (
    is_blank,
    extract_interaction_columns,
    parse_json_record,
)


def parse_json_lines(lines: DataFrame, keep_blank: bool = False) -> DataFrame:
    """Replace ``raw_line`` by the five interaction columns and ``unreadable``; skip blank lines.

    ``unreadable`` keeps the text of a line that isn't one JSON object, and is null for a record.
    With ``keep_blank``, blank lines stay so that lines can be counted, but are neither records nor
    unreadable lines.
    """
    line = col("raw_line")
    lines = lines if keep_blank else lines.where(~is_blank(line))
    # Behind a generator, the line is parsed once rather than again in every later filter.
    parsed = lines.withColumn("_record", explode(array(parse_json_record(line))))
    record = col("_record")
    unreadable = when(record.isNull(), line).alias("unreadable")
    return parsed.select(
        *lines.drop("raw_line").columns,
        *extract_interaction_columns(record, line),
        unreadable,
    )


def get_valid_records(parsed: DataFrame) -> DataFrame:
    """The rows of ``parse_json_lines`` that were JSON objects."""
    return parsed.where("unreadable IS NULL").drop("unreadable")


def get_unreadable_lines(parsed: DataFrame, *carried: str) -> DataFrame:
    """The ``raw_line`` of the rows of ``parse_json_lines`` that weren't."""
    return parsed.where(~is_blank(col("unreadable"))).select(
        *carried, col("unreadable").alias("raw_line")
    )
