"""Batched fitting of Euclidean k-means models on customer z-scores.

Choosing k takes seventy fits (seven values of k, ten restarts each), and a fit takes dozens of
iterations. Running them sequentially, as with MLlib, would scan the customers thousands of times.
This module needs only a few passes:

1. Aggregate the customers into a fixed number of weighted cells.
2. Run every restart to convergence on the cells, in one task per value of k. If the within-cell
   variance exceeds a small fraction of the best inertia, use the cells only for initialisation
   and run the restarts on the full dataset. That takes more passes, but all restarts share them.
3. Compute the exact inertia of every restart on the full dataset in one pass, and keep the best.
4. Iterate the best fits to convergence on the full dataset, sharing each pass.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tillsight.functions import geometry
from tillsight.functions.draws import DEFAULT_SEED
from tillsight.functions.expressions import comma_separated, aliased_exprs
from tillsight.operators import cells
from tillsight.operators.labelling import ClusterModel, assign_clusters_by_group
from tillsight.schema import Z_COLUMNS
from tillsight.session import target_parallelism

DEFAULT_CLUSTERS = 4

# Maximum fraction of inertia from within-cell variance, which restarts fitted on cells ignore.
_MAX_WITHIN_CELL_INERTIA_SHARE = 0.03


@dataclass(frozen=True)
class KMeansSettings:
    """K-means parameters. A fit converges when its total squared centre shift is <= ``tolerance``.

    When fitting from scratch, the tolerance is relative to the points' mean squared distance to
    their centres.
    """

    starts: int = 10
    seed: int = DEFAULT_SEED
    max_iterations: int = 300
    tolerance: float = 1e-4


@dataclass(frozen=True)
class KMeansFit:
    """Cluster centres and assignment statistics for one model fitted to one group."""

    group: int
    centres: np.ndarray
    iterations: int = 0
    tally: geometry.AssignmentStats | None = None

    @property
    def k(self) -> int:
        """The number of centres."""
        return len(self.centres)

    @property
    def is_feasible(self) -> bool:
        """Whether all clusters are non-empty and at least one has more than one point."""
        return bool(self.tally.sizes.all() and self.tally.sizes.sum() > self.k)


def fit_kmeans(
    points: DataFrame, ks: Iterable[int], settings: KMeansSettings = KMeansSettings()
) -> list[KMeansFit]:
    """Return the best fit for each k, or an empty list if ``points`` is empty."""
    num_points = points.count()
    single_group = points.selectExpr("*", "0 AS group", f"{num_points}L AS group_size")
    return fit_kmeans_by_group(single_group, num_points, ks, settings)


def fit_kmeans_by_group(
    points: DataFrame,
    max_group_size: int,
    ks: Iterable[int],
    settings: KMeansSettings = KMeansSettings(),
) -> list[KMeansFit]:
    """Return the best fit for each k and each value of the integer column ``group``.

    ``group_size`` holds each group's point count. Groups may be of any size, but the caller must
    limit the number of groups, since every task receives all centres. Each restart's centres are
    sorted, so cluster IDs do not depend on which restart is selected.
    """
    best_fits: dict[tuple[int, int], KMeansFit] = {}
    restart_fits = _fit_restarts(points, max_group_size, list(ks), settings)
    for fit in measure(points, restart_fits, find_farthest=True):
        current_best = best_fits.setdefault((fit.group, fit.k), fit)
        if fit.tally.inertia < current_best.tally.inertia:
            best_fits[fit.group, fit.k] = fit
    return _iterate_until_converged(
        points, list(best_fits.values()), settings, from_scratch=True
    )


def refine_kmeans(
    points: DataFrame,
    initial_centres: Sequence[np.ndarray],
    settings: KMeansSettings = KMeansSettings(),
) -> list[KMeansFit]:
    """Run k-means on all points from each set of initial centres. Empty clusters are not moved."""
    points = points.selectExpr(*Z_COLUMNS, "0 AS group")
    fits = measure(points, [KMeansFit(0, centres) for centres in initial_centres])
    fits = _iterate_until_converged(points, fits, settings, from_scratch=False)
    return measure(points, [_update_centres(fit, from_scratch=False) for fit in fits])


def measure(
    points: DataFrame, fits: Sequence[KMeansFit], find_farthest: bool = False
) -> list[KMeansFit]:
    """Compute each fit's assignment statistics on its group's points, in one shared pass.

    With ``find_farthest``, a second pass finds the farthest point if an empty cluster needs to be
    relocated.
    """
    if not fits:
        return []
    models = [
        (fit.group, ClusterModel.numbered(i, fit.centres)) for i, fit in enumerate(fits)
    ]
    assignments = assign_clusters_by_group(points, models)
    cluster_totals = assignments.groupBy("model_name", "cluster").agg(
        *aliased_exprs(
            size="count(*)",
            sums=f"array({comma_separated(f'sum({z})' for z in Z_COLUMNS)})",
            cost="sum(squared_distance)",
        )
    )
    fit_stats = [
        geometry.AssignmentStats(
            np.zeros(fit.k), np.zeros_like(fit.centres), np.zeros(fit.k), [0.0]
        )
        for fit in fits
    ]
    for name, cluster, size, sums, cost in cluster_totals.collect():
        stats = fit_stats[int(name)]
        stats.sizes[cluster], stats.sums[cluster], stats.costs[cluster] = (
            size,
            sums,
            cost,
        )

    if find_farthest and any(
        stats.inertia and not stats.sizes.all() for stats in fit_stats
    ):
        farthest_exprs = aliased_exprs(
            farthest=f"max(array(squared_distance, {comma_separated(Z_COLUMNS)}))"
        )
        for name, farthest in (
            assignments.groupBy("model_name").agg(*farthest_exprs).collect()
        ):
            fit_stats[int(name)] = fit_stats[int(name)]._replace(farthest=farthest)
    return [replace(fit, tally=stats) for fit, stats in zip(fits, fit_stats)]


def _fit_restarts(
    points: DataFrame, max_group_size: int, ks: list[int], settings: KMeansSettings
) -> list[KMeansFit]:
    """Initialise and fit every restart, on cells if they are fine-grained enough, else on points."""
    num_restarts = settings.starts
    seed = settings.seed
    max_iterations = settings.max_iterations
    # Iterations on cells are cheap, and a tighter tolerance saves passes over the full dataset.
    tolerance = settings.tolerance / 10

    def fit_on_cells(cells_pdf: pd.DataFrame) -> pd.DataFrame:
        group = int(cells_pdf["group"].iat[0])
        k = int(cells_pdf["k"].iat[0])
        # Round the z-scores so that partition-dependent floating-point error cannot break ties.
        cells_pdf = cells_pdf.round(dict.fromkeys(Z_COLUMNS, 12))
        weights, means, variances = geometry.Cells.of(cells_pdf, Z_COLUMNS)
        initial_centres, solutions = [], []
        for restart in range(num_restarts):
            rng = np.random.default_rng([seed, k, restart])
            centres = geometry.init_kmeans_plus_plus(means, weights, k, rng)
            initial_centres.append(centres.tolist())
            centres = geometry.run_lloyd(
                means, weights, centres, tolerance, max_iterations
            )
            solutions.append(sorted(centres.tolist()))
        # Deduplicate the solutions so that each is evaluated only once.
        unique_solutions = np.unique(solutions, axis=0)
        cell_inertia = weights @ variances
        best_inertia = cell_inertia + min(
            geometry.tally(means, solution, weights).inertia
            for solution in unique_solutions
        )
        is_converged = cell_inertia <= _MAX_WITHIN_CELL_INERTIA_SHARE * best_inertia
        output_centres = unique_solutions.tolist() if is_converged else initial_centres
        return pd.DataFrame(
            [(group, k, centres, is_converged) for centres in output_centres]
        )

    schema = "group int, k int, centres array<array<double>>, settled boolean"
    restart_rows = (
        cells.summarize(
            points.selectExpr("*", "1 AS share"), cells.FIRST_BUDGET, max_group_size
        )
        .selectExpr("*", f"explode(array({comma_separated(map(str, ks))})) AS k")
        .repartition(target_parallelism(points.sparkSession), "group", "k")
        .groupBy("group", "k")
        .applyInPandas(fit_on_cells, schema)
        .collect()
    )
    converged, pending = [], []
    for group, _, centres, is_converged in sorted(restart_rows):
        (converged if is_converged else pending).append(
            KMeansFit(group, np.array(centres))
        )
    pending = measure(points, pending, find_farthest=True)
    for fit in _iterate_until_converged(points, pending, settings, from_scratch=True):
        converged.append(
            KMeansFit(fit.group, np.array(sorted(fit.centres.tolist())), fit.iterations)
        )
    return converged


def _update_centres(fit: KMeansFit, from_scratch: bool) -> KMeansFit:
    return KMeansFit(
        fit.group, fit.tally.moved(fit.centres, from_scratch), fit.iterations + 1
    )


def _iterate_until_converged(
    points: DataFrame,
    fits: list[KMeansFit],
    settings: KMeansSettings,
    from_scratch: bool,
) -> list[KMeansFit]:
    """Update and re-evaluate each fit until its next update would meet a stopping criterion."""

    def should_stop(fit: KMeansFit, next_fit: KMeansFit) -> bool:
        if next_fit.iterations >= settings.max_iterations:
            return True
        if from_scratch and fit.tally.has_fillable_gap:
            return False
        tolerance = settings.tolerance
        if from_scratch:
            tolerance = fit.tally.allowed_movement(tolerance)
        return np.square(next_fit.centres - fit.centres).sum() <= tolerance

    while True:
        updates = {
            index: _update_centres(fit, from_scratch) for index, fit in enumerate(fits)
        }
        updates = {
            index: update
            for index, update in updates.items()
            if not should_stop(fits[index], update)
        }
        if not updates:
            return fits
        for index, fit in zip(
            updates, measure(points, list(updates.values()), from_scratch)
        ):
            fits[index] = fit
