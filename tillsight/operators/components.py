"""Connected components of a graph represented as an edge list."""

from pyspark.sql import DataFrame

from tillsight.functions.expressions import aliased_exprs
from tillsight.operators.joins import lookup
from tillsight.storage.scratch import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each node to its ``root``, the smallest node in its connected component.

    Input edges connect ``node`` and ``other``. Root nodes have no output row of their own.
    Uses alternating large-star and small-star steps (Kiveris et al., 2014), which never increase
    the edge count and collapse even a long path in a logarithmic number of steps. Each step is
    materialized to keep the query plan from growing.
    """
    edges = materialize(
        input_edges.filter("node <> other")
        .selectExpr("greatest(node, other) AS node", "least(node, other) AS root")
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree one."""
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (vertex, points)")
    degrees = endpoints.groupBy("vertex").agg(
        *aliased_exprs(points="sum(points)", links="count(*)")
    )
    return degrees.filter("points > 0 AND links > 1").isEmpty()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(*aliased_exprs(smallest="min(root)"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined = lookup(edges, min_neighbours, ["root"], "left")
    return materialize(joined.selectExpr("node", "coalesce(smallest, root) AS root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    updated_edges = lookup(edges, _min_neighbours(edges), ["node"]).selectExpr(
        "IF(root = smallest, node, root) AS node", "smallest AS root"
    )
    return materialize(updated_edges.distinct())
