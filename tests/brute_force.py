"""Single-machine reference implementations used to verify the distributed numerical methods."""

import numpy as np
import pandas as pd

from tests.support import run_reference_query
from tillsight.schema import Z_COLUMNS


def z_scores(data_dir: str) -> pd.DataFrame:
    """Return z-scores from the reference SQL, indexed and sorted by customer ID."""
    features = run_reference_query(data_dir, "scaled_features").to_pandas()
    return features.set_index("customer_id").sort_index()[list(Z_COLUMNS)]


def load_stored_models(data_dir: str) -> dict[str, pd.Series]:
    """Return each stored model's centres, indexed and sorted by cluster number."""
    centres = (
        run_reference_query(data_dir, "usable_centres")
        .to_pandas()
        .set_index("cluster_no")
        .sort_index()
    )
    return {name: rows["centre"] for name, rows in centres.groupby("model_name")}


def pairwise_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    return np.sqrt(sum((a[:, None] - b) ** 2 for a, b in zip(points.T, other_points.T)))


def assign_nearest_centres(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return pairwise_distances(points, centres).argmin(axis=1)


def inertia(points: np.ndarray, centres: np.ndarray) -> float:
    return (pairwise_distances(points, centres).min(axis=1) ** 2).sum()


def compute_cluster_means(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the mean of each cluster. Empty clusters keep their current centre."""
    labels = assign_nearest_centres(points, centres)
    groups = [points[labels == cluster] for cluster in range(len(centres))]
    return np.array(
        [
            group.mean(axis=0) if len(group) else centre
            for group, centre in zip(groups, centres)
        ]
    )


def run_lloyd(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, int]:
    """Run Lloyd's algorithm and return the final centres and the iteration count."""
    for iterations in range(1, 301):
        previous = centres
        centres = compute_cluster_means(points, centres)
        if ((centres - previous) ** 2).sum() <= 1e-4:
            break
    return centres, iterations


def fit_kmeans_with_restarts(points: np.ndarray, k: int) -> np.ndarray:
    """Return the centres with the lowest inertia across ten randomly initialised runs."""
    rng = np.random.default_rng(7)
    fits = [
        run_lloyd(points, rng.choice(points, k, replace=False))[0] for _ in range(10)
    ]
    return min(fits, key=lambda centres: inertia(points, centres))


def silhouette_scores(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Compute each point's silhouette score from all pairwise distances."""
    is_member = labels[:, None] == np.unique(labels)
    sizes = is_member.sum(axis=0)
    blocks = np.array_split(points, len(points) // 16 + 1)
    weights = is_member.astype(float)
    distance_sums = np.vstack(
        [pairwise_distances(block, points) @ weights for block in blocks]
    )
    scores = np.zeros(len(points))
    for index, (sums, own_mask) in enumerate(zip(distance_sums, is_member)):
        if sizes[own_mask][0] > 1:
            a = sums[own_mask][0] / (sizes[own_mask][0] - 1)
            b = (sums[~own_mask] / sizes[~own_mask]).min()
            scores[index] = (b - a) / max(a, b) if max(a, b) else 0.0
    return scores


def davies_bouldin(points: np.ndarray, labels: np.ndarray) -> float:
    groups = [points[labels == cluster] for cluster in np.unique(labels)]
    means = np.array([group.mean(axis=0) for group in groups])
    scatter = np.array(
        [
            pairwise_distances(group, mean[None]).mean()
            for group, mean in zip(groups, means)
        ]
    )
    separation = pairwise_distances(means, means)
    return (
        ((scatter[:, None] + scatter) / np.where(separation == 0, np.inf, separation))
        .max(axis=1)
        .mean()
    )


def principal_axes(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return explained variance ratios and sign-normalised unit axes, computed by SVD."""
    _, singular_values, axes = np.linalg.svd(
        points - points.mean(axis=0), full_matrices=False
    )
    signs = np.sign(axes[np.arange(len(axes)), np.abs(axes).argmax(axis=1)])
    return singular_values**2 / (singular_values**2).sum(), axes * signs[:, None]


def adjusted_rand(labels: np.ndarray, other_labels: np.ndarray) -> float:
    def count_pairs(counts) -> float:
        return np.sum(counts * (counts - 1) / 2)

    contingency = pd.crosstab(labels, other_labels).to_numpy()
    row_pairs = count_pairs(contingency.sum(axis=1))
    column_pairs = count_pairs(contingency.sum(axis=0))
    expected_index = row_pairs * column_pairs / count_pairs(len(labels))
    return (count_pairs(contingency) - expected_index) / (
        (row_pairs + column_pairs) / 2 - expected_index
    )


def best_jaccard_scores(labels: np.ndarray, other_labels: np.ndarray) -> list[float]:
    """For each cluster in ``labels``, return its best Jaccard score against ``other_labels``."""
    masks, other_masks = (
        [x == cluster for cluster in np.unique(x)] for x in (labels, other_labels)
    )
    return [max((a & b).sum() / (a | b).sum() for b in other_masks) for a in masks]


def area_under_roc(scores: pd.Series, outcomes: pd.Series) -> float:
    margins = scores[outcomes].to_numpy()[:, None] - scores[~outcomes].to_numpy()
    return (np.sign(margins).mean() + 1) / 2
