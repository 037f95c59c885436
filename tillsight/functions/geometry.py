"""NumPy k-means and silhouette routines that Spark tasks run on each partition of customers.

The module is pickled by value, so executors do not need the library installed. It therefore must
not import anything from the rest of the library.
"""

import sys
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Squared distance below which a point is treated as equal to a centre, to allow for rounding.
_SAME_POINT_TOLERANCE = 1e-20
# Approximate number of distances computed per block, sized to fit in the CPU cache.
_DISTANCES_PER_BLOCK = 2**16


class AssignmentStats(NamedTuple):
    """Per-cluster statistics from assigning points to their nearest centres."""

    sizes: np.ndarray
    sums: np.ndarray
    costs: np.ndarray
    # The point farthest from its nearest centre, as [squared distance, *coordinates].
    farthest: list[float]

    @property
    def inertia(self) -> float:
        """The sum of squared distances from the points to their assigned centres."""
        return float(self.costs.sum())

    @property
    def has_fillable_gap(self) -> bool:
        """Whether an empty cluster can be reseeded with a point that is not already a centre."""
        return bool(
            (self.sizes == 0).any() and self.farthest[0] > _SAME_POINT_TOLERANCE
        )

    def allowed_movement(self, tolerance: float) -> float:
        """Return the convergence tolerance, scaled by the mean squared distance if below 1."""
        return (
            tolerance * min(self.inertia / self.sizes.sum(), 1) + _SAME_POINT_TOLERANCE
        )

    def moved(self, centres: np.ndarray, fill_gap: bool) -> np.ndarray:
        """Return the centres updated to their cluster means.

        Empty clusters keep their centres. With ``fill_gap``, the first empty cluster is reseeded
        with the farthest point if possible.
        """
        non_empty = self.sizes > 0
        updated = centres.copy()
        updated[non_empty] = self.sums[non_empty] / self.sizes[non_empty, None]
        if fill_gap and self.has_fillable_gap:
            updated[non_empty.argmin()] = self.farthest[1:]
        return updated


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return pairwise squared Euclidean distances, with shape ``(len(left), len(right))``."""
    distances = np.zeros((len(left), len(right)))
    for left_coords, right_coords in zip(left.T, np.ascontiguousarray(right.T)):
        difference = left_coords[:, None] - right_coords
        distances += np.square(difference, out=difference)
    return distances


def tally(
    points: np.ndarray, centres: np.ndarray, weights: np.ndarray
) -> AssignmentStats:
    """Assign each point to its nearest centre (the first on ties) and aggregate per cluster."""
    distances = squared_distances(centres, points)
    labels = distances.argmin(axis=0)
    min_distances = distances.min(axis=0)

    def sum_by_cluster(values: np.ndarray) -> np.ndarray:
        return np.bincount(labels, values * weights, len(centres))

    farthest_idx = min_distances.argmax()
    return AssignmentStats(
        sizes=sum_by_cluster(np.ones(len(points))),
        sums=np.column_stack([sum_by_cluster(coords) for coords in points.T]),
        costs=sum_by_cluster(min_distances),
        farthest=[float(min_distances[farthest_idx]), *points[farthest_idx].tolist()],
    )


def init_kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Choose ``k`` initial centres with greedy k-means++ (Arthur and Vassilvitskii, 2007)."""
    centre_indices = [rng.choice(len(points), p=weights / weights.sum())]
    min_distances = squared_distances(points[centre_indices], points)[0]
    while len(centre_indices) < k:
        sampling_weights = min_distances * weights if min_distances.any() else weights
        candidates = rng.choice(
            len(points), size=4, p=sampling_weights / sampling_weights.sum()
        )
        trial_distances = np.minimum(
            min_distances, squared_distances(points[candidates], points)
        )
        best = (trial_distances @ weights).argmin()
        centre_indices.append(candidates[best])
        min_distances = trial_distances[best]
    return points[centre_indices]


def run_lloyd(
    points: np.ndarray,
    weights: np.ndarray,
    centres: np.ndarray,
    tolerance: float,
    max_iter: int,
) -> np.ndarray:
    """Run Lloyd's algorithm on weighted points until convergence or ``max_iter`` iterations.

    Small inputs often converge prematurely, so one Hartigan step is tried before stopping.
    """
    for _ in range(max_iter):
        stats = tally(points, centres, weights)
        previous = centres
        centres = stats.moved(centres, fill_gap=True)
        if np.square(centres - previous).sum() <= stats.allowed_movement(tolerance):
            centres = _apply_hartigan_step(points, weights, previous)
            if np.square(centres - previous).sum() <= stats.allowed_movement(tolerance):
                break
    return centres


def _apply_hartigan_step(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    """Reassign the point that most reduces inertia and return the new means (Hartigan, 1975)."""
    stats = tally(points, centres, weights)
    means = stats.moved(centres, fill_gap=False)
    labels = squared_distances(centres, points).argmin(axis=0)
    costs = squared_distances(means, points) * stats.sizes[:, None] * weights
    assigned = (labels, np.arange(len(points)))
    remaining = stats.sizes[labels] - weights
    savings = np.divide(
        costs[assigned], remaining, out=np.zeros(len(points)), where=remaining > 0
    )
    gains = savings - costs / (stats.sizes[:, None] + weights)
    gains[assigned] = 0
    target, point = np.unravel_index(gains.argmax(), gains.shape)
    if gains[target, point] > _SAME_POINT_TOLERANCE:
        for cluster, weight in (
            (labels[point], -weights[point]),
            (target, weights[point]),
        ):
            stats.sizes[cluster] += weight
            stats.sums[cluster] += weight * points[point]
    return stats.moved(centres, fill_gap=False)


class Cells(NamedTuple):
    """Groups of points, each summarised by its size, mean and total variance across dimensions."""

    sizes: np.ndarray
    means: np.ndarray
    variances: np.ndarray

    @classmethod
    def of(cls, pdf: pd.DataFrame, axes: Sequence[str]) -> "Cells":
        """Build sorted cells from ``size``, ``axes`` and ``variance``, merging equal means."""
        pdf = pdf.sort_values([*axes, "size", "variance"])
        sizes, means, variances = (
            pdf[key].to_numpy() for key in ("size", list(axes), "variance")
        )
        starts = np.flatnonzero(np.diff(means, axis=0, prepend=np.nan).any(axis=1))
        totals = np.add.reduceat(sizes, starts)
        return cls(
            totals, means[starts], np.add.reduceat(sizes * variances, starts) / totals
        )

    def reduced(self, max_cells: int) -> "Cells":
        """Merge into at most ``max_cells`` cells using divisive clustering.

        Starting from a single cell, each round ranks the splittable cells by size times standard
        deviation and splits the top half, each along its highest-variance axis.
        """
        if len(self.sizes) <= max_cells:
            return self
        labels, indices = np.zeros(len(self.sizes), int), np.arange(len(self.sizes))

        def weighted_means(values: np.ndarray) -> np.ndarray:
            return np.column_stack(
                [np.bincount(labels, v * self.sizes) / sizes for v in values.T]
            )

        while True:
            sizes = np.bincount(labels, self.sizes)
            means = weighted_means(self.means)
            offsets = self.means - means[labels]
            variances = weighted_means(offsets**2)
            above_mean = offsets[indices, variances.argmax(axis=1)[labels]] > 0
            n_above = np.bincount(labels, above_mean * self.sizes)
            priority = (
                sizes
                * np.sqrt(variances.sum(axis=1))
                * (n_above > 0)
                * (n_above < sizes)
            )
            count = min((np.count_nonzero(priority) + 1) // 2, max_cells - len(sizes))
            if not count:
                within_variances = weighted_means(self.variances[:, None])[:, 0]
                return Cells(sizes, means, variances.sum(axis=1) + within_variances)
            new_labels = np.arange(len(sizes))
            new_labels[(-priority).argsort(kind="stable")[:count]] = len(
                sizes
            ) + np.arange(count)
            labels = np.where(above_mean, new_labels[labels], labels)

    def distance_sums(self, points: np.ndarray) -> np.ndarray:
        """Return lower and upper bounds on each point's total distance to all cell members.

        By Jensen's inequality, the mean distance to a cell's members lies between the distance to
        their mean and the root mean squared distance.
        """
        bounds = np.empty((2, len(points)))
        block_size = max(_DISTANCES_PER_BLOCK // len(self.sizes), 1)
        for start in range(0, len(points), block_size):
            block = slice(start, start + block_size)
            sq_distances = squared_distances(points[block], self.means)
            bounds[0, block] = np.sqrt(sq_distances) @ self.sizes
            sq_distances += self.variances
            bounds[1, block] = np.sqrt(sq_distances, out=sq_distances) @ self.sizes
        return bounds


def silhouette_scores(
    points: np.ndarray, labels: np.ndarray, clusters: Mapping[int, Cells]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's estimated Euclidean silhouette (Rousseeuw, 1987) and its error bound.

    Requires at least two ``clusters``, and every point must be a member of one of them.
    """
    sizes = np.array([cells.sizes.sum() for cells in clusters.values()])
    lower, upper = np.stack(
        [cells.distance_sums(points) for cells in clusters.values()], axis=-1
    )
    is_own_cluster = labels[:, None] == np.array(list(clusters))
    n_other_members = is_own_cluster @ sizes - 1

    def score(intra_sums: np.ndarray, inter_sums: np.ndarray) -> np.ndarray:
        intra = intra_sums[is_own_cluster] / np.maximum(n_other_members, 1)
        inter = np.where(is_own_cluster, np.inf, inter_sums / sizes).min(axis=1)
        denom = np.maximum(intra, inter)
        is_defined = (n_other_members > 0) & (denom > 0)
        return np.divide(
            inter - intra, denom, out=np.zeros_like(denom), where=is_defined
        )

    # In a spherical 3D cell, only the two axes perpendicular to the direction of the point add to
    # the mean distance, hence the factor of 2/3.
    estimate = lower + (upper - lower) * 2 / 3
    scores = score(estimate, estimate)
    return scores, np.maximum(
        score(lower, upper) - scores, scores - score(upper, lower)
    )
