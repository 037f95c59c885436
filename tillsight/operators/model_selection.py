"""Select the number of clusters using separation and stability metrics."""

from collections.abc import Sequence
from dataclasses import astuple, dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tillsight.functions.draws import KeyedRandom
from tillsight.functions.frames import create_small_df
from tillsight.operators import cluster_quality
from tillsight.operators.kmeans import KMeansSettings, fit_kmeans, fit_kmeans_by_group
from tillsight.operators.labelling import ClusterModel, assign_clusters, compare_labels
from tillsight.schema import Z_COLUMNS
from tillsight.session import run_concurrently

DEFAULT_KS = tuple(range(2, 9))
DEFAULT_RESAMPLES = 10

# Minimum mean Jaccard similarity across resamples for a cluster to be stable (Hennig, 2007).
STABLE_JACCARD = 0.75

_SWEEP_SCHEMA = """
    k int, customers bigint, inertia double, silhouette double, davies_bouldin double,
    centres array<array<double>>
"""
_STABILITY_SCHEMA = """
    k int, resamples int, mean_adjusted_rand double, min_adjusted_rand double,
    weakest_jaccard double, stable boolean
"""


@dataclass(frozen=True)
class Candidate:
    """The best fit for one value of k, and its scores."""

    k: int
    customers: int
    inertia: float
    silhouette: float
    davies_bouldin: float
    centres: list[list[float]]


def sweep_k(
    points: DataFrame,
    ks: Sequence[int] = DEFAULT_KS,
    settings: KMeansSettings = KMeansSettings(),
) -> list[Candidate]:
    """Fit and score every k for which there are enough distinct customers."""
    fits = {
        str(fit.k): fit for fit in fit_kmeans(points, ks, settings) if fit.is_feasible
    }
    if not fits:
        return []
    models = [ClusterModel.numbered(name, fit.centres) for name, fit in fits.items()]
    assignments = assign_clusters(points, models)
    silhouette_scores, davies_bouldin_scores = run_concurrently(
        points.sparkSession,
        lambda: cluster_quality.mean_silhouette(assignments)[
            "model_name", "silhouette"
        ].collect(),
        lambda: cluster_quality.davies_bouldin(assignments)[
            "model_name", "davies_bouldin"
        ].collect(),
    )
    silhouette_scores, davies_bouldin_scores = dict(silhouette_scores), dict(
        davies_bouldin_scores
    )
    return [
        Candidate(
            k=fit.k,
            customers=int(fit.tally.sizes.sum()),
            inertia=fit.tally.inertia,
            silhouette=silhouette_scores[name],
            davies_bouldin=davies_bouldin_scores[name],
            centres=fit.centres.tolist(),
        )
        for name, fit in fits.items()
    ]


def select_best_candidate(sweep: Sequence[Candidate]) -> Candidate | None:
    """Return the candidate with the highest silhouette score, breaking ties by lowest k."""
    return max(
        sweep, key=lambda candidate: (candidate.silhouette, -candidate.k), default=None
    )


def build_sweep_table(spark: SparkSession, sweep: Sequence[Candidate]) -> DataFrame:
    """Return one row per candidate, for the elbow and silhouette curves."""
    return create_small_df(spark, map(astuple, sweep), _SWEEP_SCHEMA)


def build_best_k_table(spark: SparkSession, sweep: Sequence[Candidate]) -> DataFrame:
    """Return the best candidate as a single row, or an empty DataFrame if there is none."""
    best = select_best_candidate(sweep)
    best_df = build_sweep_table(spark, [best] if best else [])
    return best_df.select("k", "silhouette", "centres", "customers")


def cluster_stability(
    points: DataFrame,
    ks: Sequence[int] = DEFAULT_KS,
    resamples: int = DEFAULT_RESAMPLES,
    settings: KMeansSettings = KMeansSettings(),
) -> DataFrame:
    """Measure, for each k, how closely bootstrap refits reproduce the fit on the full dataset.

    Every fit labels all customers. The adjusted Rand index compares whole clusterings: 1 is
    identical and 0 is chance agreement. ``weakest_jaccard`` is the mean Jaccard similarity of the
    least reproducible cluster, and determines whether the clustering is ``stable``.
    """
    rng = KeyedRandom(("customer_id", "group"), settings.seed)
    num_copies = f"IF(group = 0, 1, {rng.bootstrap_copies('bootstrap')})"
    num_points = points.count()
    # Group 0 is the original dataset, without resampling.
    resampled = (
        points.selectExpr("*", f"explode(sequence(0, {int(resamples)})) AS group")
        .selectExpr(
            "customer_id",
            *Z_COLUMNS,
            f"explode(array_repeat(group, {num_copies})) AS group",
        )
        .selectExpr("*", f"{num_points}L AS group_size")
    )
    fits = fit_kmeans_by_group(resampled, num_points, ks, settings)
    models = {
        (fit.group, fit.k): ClusterModel.numbered(fit.group, fit.centres)
        for fit in fits
    }
    feasible_ks = {fit.k for fit in fits if fit.group == 0 and fit.is_feasible}
    model_pairs = [
        (models[0, k], models[group, k])
        for group, k in models
        if group and k in feasible_ks
    ]
    return compute_cluster_stability(points, model_pairs)


def compute_cluster_stability(
    points: DataFrame, model_pairs: Sequence[tuple[ClusterModel, ClusterModel]]
) -> DataFrame:
    """Compute agreement metrics for each k from (original, refit) model pairs.

    Spark aggregates the points into one k-by-k contingency table per pair, which is all the
    metrics need.
    """
    contingency_tables = {
        (len(refit.centres), refit.name): np.zeros(
            (len(original.centres), len(refit.centres))
        )
        for original, refit in model_pairs
    }
    for k, name, cluster, other_cluster, count in compare_labels(
        points, model_pairs
    ).collect():
        contingency_tables[k, name][cluster, other_cluster] = count

    rows = []
    for k in sorted({k for k, _ in contingency_tables}):
        tables = [
            table for (table_k, _), table in contingency_tables.items() if table_k == k
        ]
        ari_scores = [_adjusted_rand_index(table) for table in tables]
        min_jaccard = np.mean(
            [_max_jaccard_scores(table) for table in tables], axis=0
        ).min()
        rows.append(
            (
                k,
                len(tables),
                np.mean(ari_scores),
                min(ari_scores),
                min_jaccard,
                min_jaccard >= STABLE_JACCARD,
            )
        )
    return create_small_df(points.sparkSession, rows, _STABILITY_SCHEMA)


def _adjusted_rand_index(contingency: np.ndarray) -> float:
    """Compute the adjusted Rand index from a contingency table (Hubert and Arabie, 1985)."""

    def count_pairs(sizes: np.ndarray) -> float:
        return (sizes * (sizes - 1)).sum() / 2

    row_pairs = count_pairs(contingency.sum(axis=1))
    column_pairs = count_pairs(contingency.sum(axis=0))
    expected = row_pairs * column_pairs / count_pairs(contingency.sum())
    return (count_pairs(contingency) - expected) / (
        (row_pairs + column_pairs) / 2 - expected
    )


def _max_jaccard_scores(contingency: np.ndarray) -> np.ndarray:
    """Return each original cluster's highest Jaccard similarity to any cluster in the refit."""
    union_sizes = (
        contingency.sum(axis=1, keepdims=True) + contingency.sum(axis=0) - contingency
    )
    return (contingency / union_sizes).max(axis=1)
