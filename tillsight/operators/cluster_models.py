"""Batched operations on any number of stored or per-country cluster models."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, chain

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from tillsight.functions.expressions import comma_separated, aliased_exprs
from tillsight.functions.frames import create_small_df, union_by_name
from tillsight.operators import kmeans
from tillsight.operators.joins import lookup
from tillsight.operators.labelling import ClusterModel, with_nearest_centre
from tillsight.schema import Z_COLUMNS
from tillsight.storage.scratch import materialize

# Models are sent to every task, so sets larger than these limits are processed in several passes.
MODELS_PER_PASS = 16
COUNTRIES_PER_PASS = 250

_CENTRES_TYPE = "array<struct<cluster: int, centre: array<double>>>"
_COORDINATES_SCHEMA = comma_separated(f"{z} double" for z in Z_COLUMNS)


def build_centres_table(
    spark: SparkSession, models: Iterable[ClusterModel]
) -> DataFrame:
    """Convert models to a DataFrame with the ``cluster_centres`` schema."""
    rows = [
        (model.name, cluster_no, *centre)
        for model in models
        for cluster_no, centre in model.centres.items()
    ]
    return create_small_df(
        spark, rows, f"model_name string, cluster_no int, {_COORDINATES_SCHEMA}"
    )


def map_stored_models(
    centres: DataFrame, func: Callable[[list[ClusterModel]], DataFrame]
) -> DataFrame:
    """Apply ``func`` to all models in a ``cluster_centres`` table, in bounded batches.

    Centres with a non-finite coordinate are ignored.
    """
    is_finite = " AND ".join(f"abs({z}) < double('Infinity')" for z in Z_COLUMNS)
    centres_expr = f"array_sort(collect_list(struct(cluster_no, array({comma_separated(Z_COLUMNS)}))))"
    rows = (
        centres.filter(is_finite)
        .groupBy("model_name")
        .agg(*aliased_exprs(centres=centres_expr))
    )
    models = (
        ClusterModel(name, dict(model_centres))
        for name, model_centres in rows.toLocalIterator()
    )
    return _map_in_batches(models, MODELS_PER_PASS, func)


def refine_models(
    points: DataFrame,
    models: Sequence[ClusterModel],
    settings: kmeans.KMeansSettings = kmeans.KMeansSettings(),
) -> DataFrame:
    """Warm-start k-means from each model and return the final centres and cluster sizes."""
    initial_centres = [np.array(list(model.centres.values())) for model in models]
    rows = [
        (model.name, cluster_no, *centre, int(size), fit.iterations)
        for model, fit in zip(
            models, kmeans.refine_kmeans(points, initial_centres, settings)
        )
        for cluster_no, centre, size in zip(
            model.centres, fit.centres.tolist(), fit.tally.sizes
        )
    ]
    schema = f"model_name string, cluster int, {_COORDINATES_SCHEMA}, customers bigint, rounds int"
    return create_small_df(points.sparkSession, rows, schema)


def fit_country_models(
    points: DataFrame,
    k: int,
    min_customers: int,
    settings: kmeans.KMeansSettings = kmeans.KMeansSettings(),
) -> DataFrame:
    """Fit k-means per home country with enough customers, returning ``centres`` and ``inertia``.

    Countries are fitted together in shared passes, and large ones are distributed over all tasks.
    """
    spark = points.sparkSession

    def fit_countries(country_counts: list[tuple[str, int]]) -> DataFrame:
        group_rows = [
            (group, country, size)
            for group, (country, size) in enumerate(country_counts)
        ]
        groups = create_small_df(
            spark, group_rows, "group int, country string, group_size bigint"
        )
        group_points = points.join(broadcast(groups), "country")
        max_group_size = max((size for _, size in country_counts), default=0)
        rows = [
            (
                country_counts[fit.group][0],
                list(enumerate(fit.centres.tolist())),
                fit.tally.inertia,
            )
            for fit in kmeans.fit_kmeans_by_group(
                group_points, max_group_size, [k], settings
            )
        ]
        return create_small_df(
            spark, rows, f"country string, centres {_CENTRES_TYPE}, inertia double"
        )

    eligible = points.groupBy("country").count()
    eligible = eligible.filter(f"country IS NOT NULL AND count >= {int(min_customers)}")
    return _map_in_batches(
        eligible.toLocalIterator(), COUNTRIES_PER_PASS, fit_countries
    )


def assign_country_clusters(
    points: DataFrame, country_models: DataFrame, k: int
) -> DataFrame:
    """Assign clusters using each point's country model; ``modelled`` is false if there is none."""
    centres = country_models.selectExpr(
        "country",
        "centres.cluster AS numbers",
        "flatten(centres.centre) AS coordinates",
    )
    joined = lookup(points, centres, ["country"], "left")
    return with_nearest_centre(
        joined.selectExpr("*", "numbers IS NOT NULL AS modelled"), k
    )


def segment_overlap(labelled: DataFrame) -> DataFrame:
    """Count customers by model, cluster and segment, and flag each cluster's dominant segment."""
    cluster_window = "PARTITION BY model_name, cluster"
    segment_window = "PARTITION BY model_name, segment"
    return (
        labelled.groupBy("model_name", "cluster", "segment")
        .agg(*aliased_exprs(customers="count(*)"))
        .selectExpr(
            "*",
            f"customers / sum(customers) OVER ({cluster_window}) AS share_of_cluster",
            f"customers / sum(customers) OVER ({segment_window}) AS share_of_segment",
            f"row_number() OVER ({cluster_window} ORDER BY customers DESC, segment) = 1 AS is_dominant",
        )
    )


def _map_in_batches(
    items: Iterator, batch_size: int, func: Callable[[list], DataFrame]
) -> DataFrame:
    """Apply ``func`` to each batch and union the results, reading at most two batches up front."""
    batches = map(list, batched(items, batch_size))
    first = next(batches, [])
    second = next(batches, None)
    if second is None:
        return func(first)
    return union_by_name(
        *(materialize(func(batch)) for batch in chain([first, second], batches))
    )
