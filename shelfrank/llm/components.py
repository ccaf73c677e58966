"""Distributed union-find: compute the connected components of an edge list using only DataFrame operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from shelfrank.llm.expressions import aggregate_by_key
from shelfrank.sources.scratch import materialize, materialize_scoped

_EDGES_PER_FILE = 2**18


def find_component_roots(edge_list: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum node in its connected component.

    ``edge_list`` has two columns of the same orderable type. Each iteration connects every node's
    neighbours to the smallest of them, which both merges trees and halves their paths (the large-star
    and small-star steps of Kiveris et al., 2014), until every tree is a star. The minimum neighbour is
    computed by partial aggregation and joined back, so no task collects all edges of a large component.
    """

    def run_until_converged() -> DataFrame:
        edges = (
            edge_list.toDF("a", "b")
            .where("a != b")
            .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
        )
        edges = materialize(edges.distinct())
        # Iterations never increase the edge count, so the file count only needs computing once.
        n_files = 1 + edges.count() // _EDGES_PER_FILE
        while not _is_star_forest(edges):
            edges = materialize(_small_star(_large_star(edges)).coalesce(n_files))
        return edges

    return materialize_scoped(edge_list.sparkSession, run_until_converged)


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every non-root node has exactly one parent and no children."""
    nodes = edges.selectExpr("stack(2, node, true, root, false) AS (node, has_parent)")
    return (
        nodes.groupBy("node")
        .agg(expr("any(has_parent) AND count(*) > 1").alias("bent"))
        .where("bent")
        .isEmpty()
    )


def _min_parent_per_node(edges: DataFrame) -> DataFrame:
    return aggregate_by_key(edges, "node", F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's children to its minimum parent."""
    grandparents = _min_parent_per_node(edges).withColumnRenamed("node", "root")
    return edges.join(grandparents, "root", "left").selectExpr(
        "node", "coalesce(least, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    with_min_parent = edges.join(_min_parent_per_node(edges), "node")
    return with_min_parent.selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    ).distinct()
