"""Look up and run the built-in queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfrank.queries import (
    evaluation,
    indexes,
    ingest,
    profiling,
    serving,
    splits,
    streams,
    training,
)
from shelfrank.sources.tables import replace_table

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        ingest,
        profiling,
        splits,
        indexes,
        training,
        evaluation,
        serving,
        streams,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def run_query(
    spark: SparkSession, name: str, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Run a built-in query on the tables in ``data_dir``, writing the result to ``output_path`` if given."""
    if name not in QUERIES:
        raise ValueError(f"unknown query {name!r}; choose from {sorted(QUERIES)}")
    result_df = QUERIES[name](spark, data_dir)
    return replace_table(result_df, output_path) if output_path else result_df
