"""Jobs for feature scaling, PCA, customer clustering and cluster model evaluation."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillsight.functions.expressions import double
from tillsight.operators import (
    cluster_models,
    cluster_quality,
    features,
    kmeans,
    labelling,
    model_selection,
    segments,
)
from tillsight.plans.analysis import analyze_history
from tillsight.schema import LOG_COLUMNS, PCA_COLUMNS, Z_COLUMNS
from tillsight.sources import tables
from tillsight.storage.store import Store


def scaled_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Log-transform and standardise the RFM features; store the means and standard deviations."""
    analysis = analyze_history(spark, data_dir)
    Store(spark, output).replace("scaling", analysis.scaling.to_frame(spark))
    return analysis.points.select("customer_id", *LOG_COLUMNS, *Z_COLUMNS)


def pca_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project every customer onto three principal components, for 2-D and 3-D plots."""
    analysis = analyze_history(spark, data_dir)
    scores = features.project(analysis.points, analysis.components)
    return scores.select("customer_id", *PCA_COLUMNS)


def pca_explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the explained variance and loadings of each principal component."""
    return analyze_history(spark, data_dir).components.to_frame(spark)


def pca_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin the 2-D PCA projection into grid cells, so that a chart can cover every customer."""
    analysis = analyze_history(spark, data_dir)
    customers = segments.assign_segments(analysis.points, analysis.thresholds)
    return features.density_grid(features.project(customers, analysis.components))


def fit_kmeans(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    k: int = kmeans.DEFAULT_CLUSTERS,
) -> DataFrame:
    """Fit ``k`` clusters on all customers, and store the centres and inertia of the best fit."""
    points = analyze_history(spark, data_dir).points
    fits = kmeans.fit_kmeans(points, [k])
    models = [
        labelling.ClusterModel.numbered(f"kmeans_{k}", fit.centres) for fit in fits
    ]
    inertia = double(fits[0].tally.inertia if fits else None)
    centres = cluster_models.build_centres_table(spark, models).selectExpr(
        "*", f"{inertia} AS inertia"
    )
    Store(spark, output).replace("cluster_centres", centres)
    return labelling.assign_clusters(points, models).selectExpr(
        "customer_id", "cluster", "centre", "sqrt(squared_distance) AS distance"
    )


def k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means for each k from 2 to 8; report inertia, silhouette and Davies-Bouldin index."""
    return model_selection.build_sweep_table(
        spark, analyze_history(spark, data_dir).sweep
    )


def best_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose the number of clusters with the highest silhouette score."""
    return model_selection.build_best_k_table(
        spark, analyze_history(spark, data_dir).sweep
    )


def cluster_stability(
    spark: SparkSession,
    data_dir: str,
    resamples: int = model_selection.DEFAULT_RESAMPLES,
) -> DataFrame:
    """Refit each k on bootstrap resamples, to show which clusterings are stable enough to use."""
    points = analyze_history(spark, data_dir).points
    return model_selection.cluster_stability(points, resamples=resamples)


def kmeans_by_country(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    k: int = 3,
    min_customers: int = 30,
) -> DataFrame:
    """Fit k-means per home country with at least ``min_customers``, and store the centres."""
    points = analyze_history(spark, data_dir).points
    models = cluster_models.fit_country_models(points, k, min_customers)
    models = Store(spark, output).replace("country_centres", models)
    labelled = cluster_models.assign_country_clusters(points, models, k)
    return labelled.select("customer_id", "country", "modelled", "cluster", "centre")


def assign_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every customer to the nearest centre of each stored model."""

    def select_assignments(labelled: DataFrame) -> DataFrame:
        distance = "sqrt(squared_distance) AS distance"
        return labelled.selectExpr("model_name", "customer_id", "cluster", distance)

    return _report_on_stored_models(spark, data_dir, select_assignments)


def cluster_inertia(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored model's inertia (within-cluster sum of squares), for an elbow curve."""
    return _report_on_stored_models(spark, data_dir, cluster_quality.inertia)


def cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored model's mean Euclidean silhouette score; higher is better."""
    return _report_on_stored_models(spark, data_dir, cluster_quality.mean_silhouette)


def cluster_davies_bouldin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored model's Davies-Bouldin index; lower is better."""
    return _report_on_stored_models(spark, data_dir, cluster_quality.davies_bouldin)


def customer_silhouettes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's silhouette score, to find borderline cluster assignments."""
    return _report_on_stored_models(
        spark, data_dir, cluster_quality.customer_silhouettes
    )


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each stored model's clusters by size, feature means and share of revenue."""

    def summarize_clusters(labelled: DataFrame) -> DataFrame:
        return segments.summarize_customers(labelled, "cluster", within=["model_name"])

    return _report_on_stored_models(spark, data_dir, summarize_clusters)


def cluster_segment_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate each stored model's clusters against the segments, to show their overlap."""
    analysis = analyze_history(spark, data_dir)
    points = segments.assign_segments(analysis.points, analysis.thresholds)
    return _report_on_stored_models(
        spark, data_dir, cluster_models.segment_overlap, points
    )


def refine_centres(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run k-means to convergence from each stored model's centres, and store the result."""
    points = analyze_history(spark, data_dir).points
    refined = cluster_models.map_stored_models(
        tables.read_table(spark, data_dir, "cluster_centres"),
        lambda models: cluster_models.refine_models(points, models),
    )
    return Store(spark, output).replace("refined_centres", refined)


def _report_on_stored_models(
    spark: SparkSession,
    data_dir: str,
    report_fn: Callable[[DataFrame], DataFrame],
    points: DataFrame | None = None,
) -> DataFrame:
    """Assign clusters using every model in ``cluster_centres``, and apply ``report_fn``."""
    points = analyze_history(spark, data_dir).points if points is None else points
    return cluster_models.map_stored_models(
        tables.read_table(spark, data_dir, "cluster_centres"),
        lambda models: report_fn(labelling.assign_clusters(points, models)),
    )
