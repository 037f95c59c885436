"""Test the LSH forest join against brute-force Jaccard similarity."""

import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import (
    reference_components,
    make_edge_case_rows,
    prose,
    texts,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from tillsight.llm import jobs
from tillsight.llm.cores import is_in_core
from tillsight.llm.jaccard_join import (
    LSHForestSettings,
    _LSHForestIndex,
    drop_near_duplicates,
    similar_pairs,
    with_near_duplicates,
)


def brute_force_similar_pairs(rows) -> dict[tuple, float]:
    shingles = {}
    for doc_id, text in rows:
        words = text.lower().split()
        shingles[doc_id] = {
            tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1))
        }
    pairs = combinations(shingles, 2)
    scores = {
        (a, b): len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b])
        for a, b in pairs
    }
    return {pair: score for pair, score in scores.items() if score >= 0.8}


def make_near_duplicates(count: int) -> list[tuple]:
    """Generate lightly edited copies of one text, so many pairs have a similarity near 0.8."""
    rng, rows = random.Random(1), []
    for doc_id in range(count):
        words = prose(0, 140).split()
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = f"changed{doc_id}"
        rows.append((doc_id, " ".join(words)))
    return rows


def assert_exact_classes(result, rows) -> None:
    expected = reference_components(
        [doc_id for doc_id, _ in rows], brute_force_similar_pairs(rows)
    )
    assert collect_sorted_rows(result, "doc_id", "n_links", "class_id", "kept") == [
        (doc_id, n_links, root, doc_id == root)
        for doc_id, (n_links, root) in sorted(expected.items())
    ]


def test_matches_brute_force_on_generated_corpus(spark, small_dir):
    rows = collect_sorted_rows(
        jobs.read_table(spark, small_dir, "documents"), "doc_id", "text"
    )
    assert_exact_classes(jobs.near_duplicate_classes(spark, small_dir), rows)


@pytest.mark.parametrize("tiled_blocks", [1, 4])
def test_handles_tiled_cluster_transitive_chain_and_boundary_pairs(spark, tiled_blocks):
    words = prose(9, 400).split()
    chain_rows = [(500 - n, " ".join(words[8 * n : 8 * n + 100])) for n in range(12)]
    boundary_rows = [(600, "a b c d e f g h"), (601, "A b  c d e f g h i")]
    boundary_rows += [(602, "two words"), (603, "Two words")]
    rows = make_near_duplicates(200) + chain_rows + boundary_rows
    assert brute_force_similar_pairs(boundary_rows) == {(600, 601): 0.8, (602, 603): 1}
    settings = LSHForestSettings(block_rows=40, tiled_blocks=tiled_blocks)
    assert_exact_classes(with_near_duplicates(texts(spark, rows), settings), rows)


@pytest.mark.parametrize("threshold", [0.3, 0.5, 0.8])
def test_all_pairs_in_core_meet_similarity_threshold(threshold):
    subsets = (np.arange(2**15)[:, None] >> np.arange(15)) & 1
    core = subsets[
        [is_in_core(np.flatnonzero(row), np.arange(11), threshold) for row in subsets]
    ]
    intersections = core @ core.T
    sizes = core.sum(axis=1)
    assert (
        len(core) > 15
        and (intersections / (sizes[:, None] + sizes - intersections)).min()
        >= threshold
    )


def test_dense_clusters_are_counted_without_cross_block_tiles(spark, monkeypatch):
    tiled_row_counts = []
    original_compare = _LSHForestIndex.compare

    def compare_spy(index, tiled, report=None):
        tiled_row_counts.append(tiled.filter("blocks > 1").count())
        return original_compare(index, tiled, report)

    monkeypatch.setattr(_LSHForestIndex, "compare", compare_spy)
    rows = [(n, f"{prose(n % 2, 80)} number{n % 250}") for n in range(300)]
    settings = LSHForestSettings(block_rows=20, tiled_blocks=1)
    assert_exact_classes(with_near_duplicates(texts(spark, rows), settings), rows)
    assert tiled_row_counts == [0]


def test_deduplication_merges_classes_linked_only_across_blocks(spark, no_broadcasts):
    rows = make_near_duplicates(60)
    roots = {
        root
        for _, root in reference_components(
            range(60), brute_force_similar_pairs(rows)
        ).values()
    }
    # A single tree with an empty prefix puts all rows in one bucket, split into disjoint blocks.
    deduplicated = drop_near_duplicates(
        texts(spark, rows), LSHForestSettings(trees=1, block_rows=6)
    )
    assert collect_sorted_rows(deduplicated, "doc_id") == [
        (root,) for root in sorted(roots)
    ]


def test_prefix_depth_decreases_only_for_pairs_near_threshold(spark, monkeypatch):
    depths, original_match = [], _LSHForestIndex.match
    monkeypatch.setattr(
        _LSHForestIndex,
        "match",
        lambda self, n: (depths.append(n), original_match(self, n)),
    )
    near_identical_rows = [(1, prose(1, 900)), (2, prose(1, 901))]
    near_threshold_rows = list(
        enumerate(sorted({text for _, text in make_near_duplicates(80)}))
    )
    for rows in (near_identical_rows, near_threshold_rows):
        actual = {
            (a, b): score for a, b, score in similar_pairs(texts(spark, rows)).collect()
        }
        assert actual == pytest.approx(brute_force_similar_pairs(rows))
    assert depths == [6, 6, 5]


def test_keeps_one_row_per_class_with_edge_case_rows(spark):
    extra_rows = [
        (8, prose(4)),
        (9, prose(5, 60_000) + " more"),
        (10, prose(5, 30_000)),
    ]
    documents = with_conflicting_columns(
        texts(spark, make_edge_case_rows() + extra_rows), "kept", "class_id"
    )
    deduplicated = drop_near_duplicates(documents)
    expected = set(make_edge_case_rows() + extra_rows) - {
        (None, prose(4)),
        extra_rows[1],
    }
    assert deduplicated.dtypes == documents.dtypes
    assert sorted(
        collect_sorted_rows(deduplicated, "doc_id", "text"), key=repr
    ) == sorted(expected, key=repr)


def test_handles_empty_input(spark):
    assert with_near_duplicates(texts(spark, [])).isEmpty()
