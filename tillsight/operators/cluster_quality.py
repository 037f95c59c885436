"""Clustering evaluation metrics: inertia, the Davies-Bouldin index and the silhouette score.

All functions take labelled points, as returned by ``assign_clusters`` for a bounded list of
models, and use Euclidean distances between z-scores.

The exact silhouette needs all pairwise distances between customers. MLlib avoids that cost by
using squared distances, which gives a different metric. This module instead measures distances
from each customer to cells that summarise each cluster. The approximation has a strict error
bound, and the cells are refined until that bound is within tolerance.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import pandas as pd
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast, expr

from tillsight.functions import geometry
from tillsight.functions.expressions import (
    array_element_exprs,
    comma_separated,
    aliased_exprs,
    squared_distance,
)
from tillsight.functions.frames import create_small_df
from tillsight.operators import cells
from tillsight.schema import Z_COLUMNS
from tillsight.session import target_parallelism
from tillsight.storage.scratch import materialize

# Maximum absolute error of each customer's silhouette, and therefore of any mean.
SILHOUETTE_TOLERANCE = 0.02
# All cells are broadcast (80 MB at this limit). Exceeding it raises rather than losing accuracy.
_MAX_CELLS = 2_000_000
# Minimum fraction of a model's cell budget allocated to each cluster, regardless of its size.
_MIN_BUDGET_SHARE = 1 / 16

_CLUSTER_KEYS = ["model_name", "cluster"]
_DISTANCE_TO_MEAN = f"sqrt({squared_distance(Z_COLUMNS, array_element_exprs('mean'))})"
# Both separation metrics need at least two clusters, one of them with more than one member.
_HAS_VALID_CLUSTER_COUNT = "used_clusters >= 2 AND used_clusters < customers"


def inertia(labelled: DataFrame) -> DataFrame:
    """Compute each model's sum of squared distances from customers to their assigned centroids."""
    return (
        labelled.groupBy("model_name", "k", "cluster")
        .agg(*aliased_exprs(size="count(*)", cost="sum(squared_distance)"))
        .groupBy("model_name", *aliased_exprs(centres="k"))
        .agg(
            *aliased_exprs(
                used_clusters="int(count(*))",
                customers="sum(size)",
                inertia="sum(cost)",
            )
        )
    )


def davies_bouldin(labelled: DataFrame) -> DataFrame:
    """Compute each model's Davies-Bouldin index (mean worst-case overlap); lower is better."""
    cluster_stats = (
        _with_cluster_mean(labelled)
        .groupBy(*_CLUSTER_KEYS, "mean")
        .agg(*aliased_exprs(size="count(*)", scatter=f"avg({_DISTANCE_TO_MEAN})"))
    )
    separation = f"sqrt({squared_distance(array_element_exprs('a.mean'), array_element_exprs('b.mean'))})"
    similarity = f"coalesce(try_divide(a.scatter + b.scatter, {separation}), 0D)"
    max_similarities = (
        f"transform(shapes, a -> array_max(transform(shapes, b -> {similarity})))"
    )
    index = f"aggregate({max_similarities}, 0D, (total, worst) -> total + worst) / used_clusters"
    return (
        cluster_stats.groupBy("model_name")
        .agg(
            *aliased_exprs(
                used_clusters="int(count(*))",
                customers="sum(size)",
                shapes="array_sort(collect_list(struct(mean, scatter)))",
            )
        )
        .selectExpr(
            "model_name",
            "used_clusters",
            f"IF({_HAS_VALID_CLUSTER_COUNT}, {index}, NULL) AS davies_bouldin",
        )
    )


def mean_silhouette(
    labelled: DataFrame, tolerance: float = SILHOUETTE_TOLERANCE
) -> DataFrame:
    """Compute each model's mean silhouette score, from -1 to 1; higher is better."""
    return (
        customer_silhouettes(labelled, tolerance)
        .groupBy("model_name")
        .agg(
            *aliased_exprs(
                used_clusters="size(collect_set(cluster))",
                customers="count(*)",
                silhouette="avg(silhouette)",
            )
        )
        .withColumn(
            "silhouette", expr(f"IF({_HAS_VALID_CLUSTER_COUNT}, silhouette, NULL)")
        )
    )


def customer_silhouettes(
    labelled: DataFrame, tolerance: float = SILHOUETTE_TOLERANCE
) -> DataFrame:
    """Compute the silhouette score per customer and model; null for single-cluster models."""
    cluster_sizes = (
        labelled.groupBy(*_CLUSTER_KEYS).agg(*aliased_exprs(size="count(*)")).collect()
    )
    cell_budget = cells.FIRST_BUDGET
    while True:
        scored = materialize(
            _compute_silhouettes(
                labelled, _build_cluster_cells(labelled, cluster_sizes, cell_budget)
            )
        )
        if (scored.selectExpr("max(error)").first()[0] or 0) <= tolerance:
            return scored.drop("error")
        cell_budget *= 4


def _with_cluster_mean(labelled: DataFrame) -> DataFrame:
    """Add the ``mean`` of each point's cluster."""
    points = labelled.select(*_CLUSTER_KEYS, *Z_COLUMNS)
    mean_sql = f"array({comma_separated(f'avg({z})' for z in Z_COLUMNS)})"
    # Safe to broadcast: one row per centroid of the models used to label the points.
    return points.join(
        broadcast(points.groupBy(*_CLUSTER_KEYS).agg(*aliased_exprs(mean=mean_sql))),
        _CLUSTER_KEYS,
    )


def _build_cluster_cells(
    labelled: DataFrame, cluster_sizes: list[Row], cell_budget: int
) -> dict[str, dict[int, geometry.Cells]]:
    """Summarise each cluster as cells, allocating each model's cell budget by cluster size."""
    customer_counts = Counter()
    for model_name, _, size in cluster_sizes:
        customer_counts[model_name] += size
    groups = create_small_df(
        labelled.sparkSession,
        [
            (
                model_name,
                cluster,
                group_id,
                size,
                max(size / customer_counts[model_name], _MIN_BUDGET_SHARE),
            )
            for group_id, (model_name, cluster, size) in enumerate(cluster_sizes)
        ],
        "model_name string, cluster int, group int, group_size bigint, share double",
    )
    max_cluster_size = max((cluster.size for cluster in cluster_sizes), default=0)
    members = labelled.join(broadcast(groups), _CLUSTER_KEYS)
    summary = cells.summarize(
        members, cell_budget, max_cluster_size, customer_counts.total()
    )
    if (
        sum(min(row.group_size, row.share * cell_budget) for row in groups.collect())
        > _MAX_CELLS
    ):
        raise ValueError("The silhouettes cannot be held to so small a tolerance")
    cells_by_model = {model_name: {} for model_name in customer_counts}
    for group_id, rows in summary.toArrow().to_pandas().groupby("group"):
        model_name, cluster, _ = cluster_sizes[group_id]
        cells_by_model[model_name][cluster] = geometry.Cells.of(rows, Z_COLUMNS)
    return cells_by_model


def _compute_silhouettes(
    labelled: DataFrame, cells_by_model: Mapping[str, Mapping[int, geometry.Cells]]
) -> DataFrame:
    """Approximate each customer's ``silhouette`` from the cells, with an ``error`` bound."""
    spark = labelled.sparkSession
    broadcast_cells = spark.sparkContext.broadcast(
        {
            name: {label: tuple(data) for label, data in clusters.items()}
            for name, clusters in cells_by_model.items()
        }
    )

    def score_customers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, rows in batch.groupby("model_name"):
                clusters = {
                    label: geometry.Cells(*data)
                    for label, data in broadcast_cells.value[name].items()
                }
                scores = errors = None
                if len(clusters) >= 2:
                    points = rows[list(Z_COLUMNS)].to_numpy()
                    labels = rows["cluster"].to_numpy()
                    scores, errors = geometry.silhouette_scores(
                        points, labels, clusters
                    )
                yield rows.drop(columns=list(Z_COLUMNS)).assign(
                    silhouette=scores, error=errors
                )

    schema = "model_name string, customer_id bigint, cluster int, silhouette double, error double"
    return (
        labelled.select("customer_id", *_CLUSTER_KEYS, *Z_COLUMNS)
        .repartition(target_parallelism(spark), "customer_id")
        .mapInPandas(score_customers, schema)
    )
