"""Vector aggregation and scoring for the recommender, for item vectors small enough to broadcast.

Each row holds one customer's ``items``, and tasks process rows in Arrow batches. This avoids
shuffling a vector per purchase or producing a row per customer-product pair.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

# Scores are computed in tiles of this many customers by this many products.
_TILE_SIZE = 256
# Relative margin on score upper bounds, far larger than the floating-point error of a dot product.
_BOUND_TOLERANCE = 1e-6


def sum_item_vectors(weights: DataFrame, dim: int) -> Column:
    """Sum the ``vector`` of each ``item`` in a row's ``items``."""
    weights_bc = weights.sparkSession.sparkContext.broadcast(
        _to_item_matrix(weights, dim).T.copy()
    )

    @arrow_udf("array<double>")
    def sum_vectors(histories: pa.Array) -> pa.Array:
        items = histories.flatten().to_numpy()
        item_counts = histories.value_lengths().to_numpy()
        offsets = item_counts.cumsum() - item_counts
        sums = np.column_stack(
            [
                np.add.reduceat(component[items], offsets)
                for component in weights_bc.value
            ]
        )
        return pa.ListArray.from_arrays(np.arange(len(sums) + 1) * dim, sums.ravel())

    return sum_vectors.asNondeterministic()("items")


def sum_buyer_vectors(
    histories: DataFrame, weights: DataFrame, dim: int, shrinkage: int
) -> DataFrame:
    """Count the ``buyers`` of each ``item`` and sum their preference vectors, per partition.

    A buyer's preference vector (``taste``) is the sum of their items' weights, divided by their
    item count plus ``shrinkage``.
    """
    weights_bc = weights.sparkSession.sparkContext.broadcast(
        _to_item_matrix(weights, dim).T.copy()
    )

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros_like(weights_bc.value)
        buyer_counts = np.zeros(sums.shape[1], np.int64)
        for batch in batches:
            items = batch[0].flatten().to_numpy()
            item_counts = batch[0].value_lengths().to_numpy()
            offsets = item_counts.cumsum() - item_counts
            buyer_counts += np.bincount(items, minlength=len(buyer_counts))
            for total, component in zip(sums, weights_bc.value):
                preferences = np.add.reduceat(component[items], offsets) / (
                    item_counts + shrinkage
                )
                total += np.bincount(
                    items, preferences.repeat(item_counts), len(buyer_counts)
                )
        (sold_items,) = buyer_counts.nonzero()
        vectors = pa.ListArray.from_arrays(
            np.arange(len(sold_items) + 1) * dim, sums.T[sold_items].ravel()
        )
        yield pa.record_batch(
            {"item": sold_items, "buyers": buyer_counts[sold_items], "taste": vectors}
        )

    schema = "item bigint, buyers bigint, taste array<double>"
    return histories.select("items").mapInArrow(aggregate_partition, schema)


def top_unpurchased_items(
    item_vectors: DataFrame, dim: int, k: int, decimals: int
) -> Column:
    """Return the top ``k`` (item, score) pairs for a row's ``taste``, excluding its ``items``.

    Scores are rounded to ``decimals`` places and must be positive; ties go to the lower item index.
    Items are scanned in tiles by descending vector norm, stopping early once the upper bound on
    the remaining scores is too low to change a customer's top ``k``.
    """
    matrix = _to_item_matrix(item_vectors, dim)
    scale = 10.0**decimals
    norms = np.linalg.norm(matrix, axis=1)
    by_norm = np.argsort(-norms)
    tiles = [
        np.sort(by_norm[start : start + _TILE_SIZE])
        for start in range(0, len(matrix), _TILE_SIZE)
    ]
    positions = np.argsort(np.concatenate([by_norm[:0], *tiles]))
    tiles = [
        (items, matrix[items].T, norms[items].max() * (1 + _BOUND_TOLERANCE))
        for items in tiles
    ]
    index_bc = item_vectors.sparkSession.sparkContext.broadcast((tiles, positions))

    def search_top_k(
        preferences: np.ndarray, histories: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        tiles, positions = index_bc.value
        purchase_rows = np.arange(len(preferences)).repeat(
            histories.value_lengths().to_numpy()
        )
        purchase_tiles, purchase_cols = np.divmod(
            positions[histories.flatten().to_numpy()], _TILE_SIZE
        )
        preference_norms = np.linalg.norm(preferences, axis=1)
        # Top scores are held as whole numbers, multiplied by ``scale``, until they are returned.
        top_items = np.zeros((len(preferences), k), np.int64)
        top_scores = np.zeros((len(preferences), k))
        for tile_index, (items, vectors, max_norm) in enumerate(tiles):
            thresholds = np.maximum(top_scores[:, -1], 1)
            is_active = np.rint(preference_norms * max_norm * scale) >= thresholds
            if not is_active.any():
                break
            (rows,) = is_active.nonzero()
            scores = preferences[rows] @ vectors
            purchase_mask = (purchase_tiles == tile_index) & is_active[purchase_rows]
            scores[
                rows.searchsorted(purchase_rows[purchase_mask]),
                purchase_cols[purchase_mask],
            ] = 0
            can_improve = np.rint(scores.max(axis=1) * scale) >= thresholds[rows]
            rows = rows[can_improve]
            scores = np.rint(scores[can_improve] * scale)
            candidates = [top_items[rows]]
            candidate_scores = [top_scores[rows]]
            row_indices = np.arange(len(rows))
            for _ in range(k):
                best_cols = scores.argmax(axis=1)
                candidates.append(items[best_cols])
                candidate_scores.append(scores[row_indices, best_cols])
                scores[row_indices, best_cols] = 0
            candidates = np.column_stack(candidates)
            candidate_scores = np.column_stack(candidate_scores)
            order = (
                row_indices[:, None],
                np.lexsort((candidates, -candidate_scores))[:, :k],
            )
            top_items[rows], top_scores[rows] = (
                candidates[order],
                candidate_scores[order],
            )
        return top_items, top_scores / scale

    @arrow_udf("array<struct<item: bigint, score: double>>")
    def recommend_items(preferences: pa.Array, histories: pa.Array) -> pa.Array:
        preferences = preferences.flatten().to_numpy().reshape(-1, dim)
        items = np.zeros((len(preferences), k), np.int64)
        scores = np.zeros((len(preferences), k))
        for start in range(0, len(preferences), _TILE_SIZE):
            rows = slice(start, start + _TILE_SIZE)
            items[rows], scores[rows] = search_top_k(preferences[rows], histories[rows])
        is_positive = scores > 0
        pairs = pa.StructArray.from_arrays(
            [items[is_positive], scores[is_positive]], ["item", "score"]
        )
        return pa.ListArray.from_arrays(
            np.append(0, is_positive.sum(axis=1).cumsum()), pairs
        )

    return recommend_items.asNondeterministic()("taste", "items")


def _to_item_matrix(vectors: DataFrame, dim: int) -> np.ndarray:
    """Collect the vectors to the driver as a matrix with rows indexed by ``item``."""
    table = vectors.toArrow().sort_by("item")
    return table["vector"].combine_chunks().flatten().to_numpy().reshape(-1, dim)
