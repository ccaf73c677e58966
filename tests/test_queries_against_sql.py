"""Tests that each query matches its DuckDB reference SQL, where one is defined."""

import inspect
import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from shelfrank.queries.evaluation import ndcg_at_k
from shelfrank.queries.profiling import frequent_users
from shelfrank.queries.registry import QUERIES
from tests.support import (
    LARGE_CLUSTER_CONF,
    assert_rows_close,
    connect_duckdb,
    get_query_plan,
    settings,
)

QUERIES_WITH_SQL = {
    name: (query, statement)
    for name, query in QUERIES.items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}


@pytest.fixture(
    scope="module", params=["supplied tables", "awkward tables on a large cluster"]
)
def outcomes(request, spark, tiny_dir, awkward_dir):
    """Return the data directory and a completed future per query. Small jobs run much faster concurrently."""
    data_dir, overrides = tiny_dir, {}
    if request.param != "supplied tables":
        data_dir, overrides = awkward_dir, {
            **LARGE_CLUSTER_CONF,
            "spark.sql.session.timeZone": "America/Los_Angeles",
        }

    def run_query(query):
        result_df = query(spark, data_dir)
        return result_df.columns, result_df.collect(), result_df

    with settings(spark, overrides), ThreadPoolExecutor(6) as pool:
        return data_dir, {
            name: pool.submit(run_query, query)
            for name, (query, _) in QUERIES_WITH_SQL.items()
        }


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(outcomes, name):
    data_dir, futures = outcomes
    columns, rows, result_df = futures[name].result()
    expected = connect_duckdb(data_dir).sql(QUERIES_WITH_SQL[name][1])
    assert columns == expected.columns
    assert_rows_close(rows, expected.fetchall())
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_query_plan(result_df)
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, tiny_dir):
    plan = get_query_plan(frequent_users(spark, tiny_dir))
    assert (
        "PushedFilters: [IsNotNull(user_id)]" in plan
        and "ReadSchema: struct<user_id:bigint>" in plan
    )


def test_ranking_metrics_shuffle_predictions_once(spark, tiny_dir):
    metrics_df = ndcg_at_k(spark, tiny_dir)
    metrics_df.collect()
    assert "ReusedExchange" in get_query_plan(metrics_df)
