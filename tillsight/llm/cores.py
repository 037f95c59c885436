"""Count links within a group of near-duplicates without pairwise comparison.

A majority vote over a sample of the group gives its *consensus*, a set of c shingles, and each
member is compared only with that set. Two texts that are missing m and m' of those shingles and
have a and a' extra ones have a Jaccard similarity of at least (c - m - m') / (c + a + a'). This
exceeds a threshold t whenever both satisfy m + t * a < (1 - t) * c / 2. Such texts form a *core*:
a clique in which every pair is guaranteed to be linked.

The bound holds for any consensus, so a poor sample only leaves more pairs to compare directly.
"""

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from tillsight.functions.expressions import aliased_exprs
from tillsight.functions.frames import top_per_group
from tillsight.llm.linking import KEY_TYPE
from tillsight.llm.shingles import shingle_set
from tillsight.llm.tasks import map_rows
from tillsight.operators.joins import lookup
from tillsight.storage.scratch import materialize

# A node, the total row count of the other nodes in its core, and the core's smallest node.
CORE_MEMBER_SCHEMA = f"node {KEY_TYPE}, links long, root {KEY_TYPE}"

_CONSENSUS_SAMPLE_SIZE = 15


def is_in_core(shingles: np.ndarray, consensus: np.ndarray, threshold: float) -> bool:
    """Return whether a shingle set is close enough to the consensus to match every core member."""
    n_shared = len(np.intersect1d(shingles, consensus, assume_unique=True))
    deviation = len(consensus) - n_shared + threshold * (len(shingles) - n_shared)
    # Exclude borderline cases so that floating-point error never decides a link here.
    return deviation + 1e-6 < (1 - threshold) * len(consensus) / 2


def find_core_members(
    groups: DataFrame,
    nodes: DataFrame,
    texts: DataFrame,
    threshold: float,
    shingle_size: int,
) -> DataFrame:
    """Return materialized ``CORE_MEMBER_SCHEMA`` rows for the nodes that belong to a core.

    ``groups`` has one row per ``crowd`` (group id) and ``node``, with the group size in ``blocks``.
    ``nodes`` provides ``copies``, and ``texts`` provides ``text`` by ``key``. Each node is checked
    only against its largest group, so it belongs to at most one core. Groups with the same
    consensus share a core.
    """

    def filter_core_members(rows: Iterable[tuple]) -> Iterator[tuple]:
        for node, copies, text, consensus_bytes in rows:
            consensus = np.frombuffer(consensus_bytes, np.uint64)
            if is_in_core(shingle_set(text, shingle_size), consensus, threshold):
                yield node, copies, xxhash.xxh3_128_digest(consensus_bytes)

    assignments = groups.groupBy("node").agg(
        *aliased_exprs(home="max(struct(blocks, crowd)).crowd")
    )
    assignments = materialize(assignments.join(nodes.select("node", "copies"), "node"))
    members = lookup(
        texts.withColumnRenamed("key", "node"), assignments, ["node"], spread_by=()
    )
    members = materialize(
        members.dropDuplicates(["node"]).withColumnRenamed("home", "crowd")
    )

    consensus_df = _compute_consensus_shingles(
        groups, members.select("node", "text"), shingle_size
    )
    candidates = lookup(members, consensus_df, ["crowd"], spread_by=["node"])
    candidates = candidates.select("node", "copies", "text", "consensus")
    matched = materialize(
        map_rows(
            candidates,
            filter_core_members,
            f"node {KEY_TYPE}, copies long, core binary",
        )
    )
    cores = matched.groupBy("core").agg(
        *aliased_exprs(root="min(node)", rows="sum(copies)")
    )
    result = lookup(matched, cores, ["core"]).selectExpr(
        "node", "rows - copies AS links", "root"
    )
    return materialize(result)


def _compute_consensus_shingles(
    groups: DataFrame, texts: DataFrame, shingle_size: int
) -> DataFrame:
    """Return each group's ``consensus``: the shingles in most of its sampled texts, as bytes."""

    def select_majority_shingles(rows: Iterable[tuple]) -> Iterator[tuple]:
        for group_id, group_rows in itertools.groupby(rows, lambda row: row[0]):
            shingle_sets = [shingle_set(text, shingle_size) for _, text in group_rows]
            shingles, counts = np.unique(
                np.concatenate(shingle_sets), return_counts=True
            )
            yield group_id, shingles[2 * counts > len(shingle_sets)].tobytes()

    sample = top_per_group(
        groups.select("crowd", "node"),
        "crowd",
        [xxhash64("node")],
        _CONSENSUS_SAMPLE_SIZE,
    )
    sample_texts = lookup(texts, materialize(sample), ["node"], spread_by=()).select(
        "crowd", "text"
    )
    sample_texts = sample_texts.repartition("crowd").sortWithinPartitions("crowd")
    return materialize(
        map_rows(sample_texts, select_majority_shingles, "crowd long, consensus binary")
    )
