"""Assign customers to their nearest cluster centre under one or more models, without a shuffle.

Centres are sent to tasks as a query literal, so callers must limit the number of models. The
generated code treats them as data, so it is compiled only once even when the centres change.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import from_json, get, inline, lit

from tillsight.functions.expressions import (
    comma_separated,
    aliased_exprs,
    squared_distance,
)
from tillsight.schema import Z_COLUMNS

_NUM_DIMENSIONS = len(Z_COLUMNS)
_MODEL_TYPE = "struct<model_name: string, k: int, numbers: array<int>, coordinates: array<double>>"


@dataclass(frozen=True)
class ClusterModel:
    """A named set of centres in z-score space, keyed by cluster ID."""

    name: str
    centres: Mapping[int, Sequence[float]]

    @classmethod
    def numbered(
        cls, name: object, centres: Sequence[Sequence[float]]
    ) -> "ClusterModel":
        """Create a model with cluster IDs assigned from 0 in the order of ``centres``."""
        return cls(
            str(name), {i: list(map(float, centre)) for i, centre in enumerate(centres)}
        )


def assign_clusters(points: DataFrame, models: Sequence[ClusterModel]) -> DataFrame:
    """Assign each point to its nearest cluster under every model.

    Adds ``model_name``, ``k``, ``cluster``, ``centre`` and ``squared_distance``.
    """
    models_literal = _typed_literal(
        [_record(model) for model in models], f"array<{_MODEL_TYPE}>"
    )
    return with_nearest_centre(
        points.select("*", inline(models_literal)), _max_k(models)
    )


def assign_clusters_by_group(
    points: DataFrame, models: Sequence[tuple[int, ClusterModel]]
) -> DataFrame:
    """Like ``assign_clusters``, but apply each model only to the points in its ``group``."""
    records_by_group = [[] for _ in range(max(group for group, _ in models) + 1)]
    for group, model in models:
        records_by_group[group].append(_record(model))
    group_models = get(
        _typed_literal(records_by_group, f"array<array<{_MODEL_TYPE}>>"), "group"
    )
    max_k = _max_k([model for _, model in models])
    return with_nearest_centre(points.select("*", inline(group_models)), max_k)


def compare_labels(
    points: DataFrame, model_pairs: Sequence[tuple[ClusterModel, ClusterModel]]
) -> DataFrame:
    """Count the points in each combination of cluster assignments for each pair of models.

    ``cluster`` comes from the first model; ``k``, ``model_name`` and ``other_cluster`` come from
    the second.
    """
    records = [
        {"first": _record(first), "second": _record(second)}
        for first, second in model_pairs
    ]
    schema = f"array<struct<first: {_MODEL_TYPE}, second: {_MODEL_TYPE}>>"
    max_k = _max_k([model for pair in model_pairs for model in pair])
    paired = points.select(*Z_COLUMNS, inline(_typed_literal(records, schema)))
    first_assignments = with_nearest_centre(
        paired.select(*Z_COLUMNS, "first.*", "second"), max_k
    )
    first_assignments = first_assignments.selectExpr(
        *Z_COLUMNS, "cluster AS first_cluster", "second.*"
    )
    return (
        with_nearest_centre(first_assignments, max_k)
        .groupBy(
            "k",
            "model_name",
            *aliased_exprs(cluster="first_cluster", other_cluster="cluster"),
        )
        .agg(*aliased_exprs(customers="count(*)"))
    )


def with_nearest_centre(points: DataFrame, max_k: int) -> DataFrame:
    """Add the nearest ``cluster``, its ``centre`` and the ``squared_distance`` to it.

    Centres are read from each row: ``numbers`` holds the cluster IDs in ascending order and
    ``coordinates`` holds the flattened centres. Ties resolve to the lowest cluster ID. Rows
    without centres or without z-scores get nulls.
    """
    distances = comma_separated(
        squared_distance(
            Z_COLUMNS,
            (f"get(coordinates, {offset + axis})" for axis in range(_NUM_DIMENSIONS)),
        )
        for offset in range(0, _NUM_DIMENSIONS * max(max_k, 1), _NUM_DIMENSIONS)
    )
    nearest_index = "int(array_position(_distances, array_min(_distances))) - 1"
    # Use explode so that the distances are computed once per row rather than once per reference.
    return points.selectExpr(
        "*", f"explode(array(array({distances}))) AS _distances"
    ).selectExpr(
        "* EXCEPT (numbers, coordinates, _distances)",
        f"get(numbers, {nearest_index}) AS cluster",
        f"slice(coordinates, {_NUM_DIMENSIONS} * ({nearest_index}) + 1, {_NUM_DIMENSIONS}) AS centre",
        "array_min(_distances) AS squared_distance",
    )


def _max_k(models: Sequence[ClusterModel]) -> int:
    return max((len(model.centres) for model in models), default=0)


def _record(model: ClusterModel) -> dict:
    cluster_ids = sorted(model.centres)
    return {
        "model_name": model.name,
        "k": len(cluster_ids),
        "numbers": cluster_ids,
        "coordinates": [
            value for cluster_id in cluster_ids for value in model.centres[cluster_id]
        ],
    }


def _typed_literal(value: list, schema: str) -> Column:
    return from_json(lit(json.dumps(value)), schema)
