"""Test HNSW-based embedding deduplication against brute-force cosine similarity."""

import numpy as np

from tests.llm.support import (
    assert_conflicting_columns_preserved,
    reference_components,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from tillsight.functions.frames import create_small_df
from tillsight.llm.embedding_dedup import (
    GraphSearchSettings,
    tune_beam_width,
    with_embedding_duplicates,
)
from tillsight.llm.hnsw import Graph

SCHEMA = "vec_id long, embedding array<float>, label int"


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_clustered_vectors() -> np.ndarray:
    """Generate random vectors with near-threshold pairs, duplicates and one dense cluster.

    The cluster is much larger than the beam width.
    """
    rng = np.random.default_rng(2)
    base = rng.normal(size=(1500, 32))
    originals = np.vstack([base[:300], np.repeat(base[300:301], 400, axis=0)])
    perturbed = originals + rng.normal(size=originals.shape) * rng.uniform(
        0.05, 0.22, (700, 1)
    )
    return rng.permutation(
        np.vstack([base, perturbed, perturbed[::20], 3 * perturbed[:5]])
    ).astype(np.float32)


def test_finds_duplicates_across_shards(spark):
    vectors = make_clustered_vectors()
    labels = (np.arange(len(vectors)) % 7 == 0).astype(int)
    unit_vectors = normalize_vectors(vectors.astype(float))
    adjacency = np.triu(
        (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels), 1
    )
    expected = reference_components(range(len(vectors)), zip(*adjacency.nonzero()))
    df = create_small_df(
        spark, zip(range(len(vectors)), vectors.tolist(), labels.tolist()), SCHEMA
    )
    actual = with_embedding_duplicates(
        df, GraphSearchSettings(shard_rows=700)
    ).collect()
    assert all(row.n_links <= expected[row.vec_id][0] for row in actual)
    assert all(row.kept == (row.vec_id == row.component_id) for row in actual)
    assert sum(row.n_links for row in actual) >= 0.999 * 2 * adjacency.sum() > 10_000
    assert (
        np.mean([(r.n_links, r.component_id) == expected[r.vec_id] for r in actual])
        >= 0.995
    )


def test_beam_width_increases_until_target_recall_is_met():
    graph = Graph.build(
        normalize_vectors(np.random.default_rng(0).normal(size=(3000, 64))).astype(
            np.float32
        )
    )
    assert [len(layer) for layer in graph.layers] == [3000, 188, 12]
    low_recall_width, high_recall_width = (
        tune_beam_width(
            graph, graph.vectors, GraphSearchSettings(first_beam=1, recall=recall)
        )
        for recall in (0.1, 0.99)
    )
    assert low_recall_width < high_recall_width <= 256
    assert (
        graph.within(graph.vectors[1000:1500], 0.98, high_recall_width)
        .any(axis=1)
        .mean()
        >= 0.97
    )


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [1, float("inf")],
    ] * 2
    rows = [(100 + n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    rows += [
        (120, [1, 0], None),
        (121, [1, 0], None),
        (122, [1, 0], 2),
        (123, [1, 0, 0], 1),
    ]
    singletons = [(vec_id, 0, vec_id, True) for vec_id, *_ in rows]
    rows += [
        (None, [1, 0], 1),
        (1, [1e-30, 0], 1),
        (2, [3e38, 1e30], 1),
        (2, [3e38, 1e30], 1),
    ]
    rows += [(3, [2], 1), (4, [5], 1), (5, [-1], 1)]
    result = with_embedding_duplicates(
        with_conflicting_columns(create_small_df(spark, rows, SCHEMA), "kept")
    )
    assert collect_sorted_rows(result, "vec_id", "n_links", "component_id", "kept") == [
        (None, 3, 1, False),
        (1, 3, 1, True),
        (2, 3, 1, False),
        (2, 3, 1, False),
        (3, 1, 3, True),
        (4, 1, 3, False),
        (5, 0, 5, True),
        *singletons,
    ]
    assert_conflicting_columns_preserved(result)


def test_handles_empty_input(spark):
    assert with_embedding_duplicates(create_small_df(spark, [], SCHEMA)).isEmpty()
