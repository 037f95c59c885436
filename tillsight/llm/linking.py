"""Aggregate the links found by each task into per-row link counts and connected components.

Rows with equal ``content`` are first deduplicated into one *node* with a ``copies`` count. Tasks
then compare nodes and emit results per node rather than per pair, so that a large cluster of
similar rows never produces a quadratic number of output rows.
"""

import numpy as np
from pyspark.sql import DataFrame

from tillsight.functions.expressions import aliased_exprs
from tillsight.functions.frames import union_by_name
from tillsight.operators.components import connected_components
from tillsight.operators.joins import lookup
from tillsight.storage.scratch import materialize

KEY_TYPE = "struct<anonymous: boolean, id: long, digest: long>"
# A node, the number of rows linked to it within one task, and its task-local component root.
LINK_COUNT_SCHEMA = f"node {KEY_TYPE}, links long, other {KEY_TYPE}"


class LinkCounter:
    """Counts links between the nodes of one task and tracks their components with union-find."""

    def __init__(self, copies: np.ndarray):
        self._copies = copies
        self.links = np.zeros(len(copies), np.int64)
        self.roots = np.arange(len(copies))

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Add links given as pairs of node indices. Each pair must be added at most once."""
        np.add.at(self.links, left, self._copies[right])
        np.add.at(self.links, right, self._copies[left])
        while (unmerged := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[unmerged]]
            right = self.roots[right[unmerged]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while (self.roots != (grandparents := self.roots[self.roots])).any():
                self.roots = grandparents


def deduplicate_nodes(df: DataFrame, **aggregations: str) -> DataFrame:
    """Materialize one row per distinct non-null ``content``, with its minimum ``key`` as ``node``."""
    groups = df.filter("content IS NOT NULL").groupBy("content")
    return materialize(
        groups.agg(*aliased_exprs(node="min(key)", copies="count(*)", **aggregations))
    )


def assign_components(
    df: DataFrame, nodes: DataFrame, link_counts: DataFrame
) -> DataFrame:
    """Return each linked ``key`` with its ``links`` and ``rows`` counts and its component ``root``.

    The root is the smallest key in the component.
    """
    node_stats = union_by_name(
        nodes.selectExpr("node", "content", "copies - 1 AS links", "node AS root"),
        link_counts.select("node", "links"),
        connected_components(link_counts.select("node", "other")),
    )
    totals = node_stats.groupBy("node").agg(
        *aliased_exprs(content="max(content)", links="sum(links)", root="min(root)")
    )
    linked_nodes = materialize(totals.filter("links > 0").drop("node"))
    members = lookup(df.select("key", "content"), linked_nodes, ["content"])
    return materialize(
        members.groupBy("key", "links", "root").agg(*aliased_exprs(rows="count(*)"))
    )
