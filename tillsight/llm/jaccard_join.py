"""Self-join a corpus on the Jaccard similarity of word shingles.

Candidates come from an LSH forest (Bawa, Condie and Ganesan, 2005). Each tree is a trie over a
subset of MinHash labels, stored as rows sorted by prefix, so a subtree is a contiguous range of
rows. Two texts with similarity s share a prefix of d labels with probability s^d in each tree. The
join shortens the prefix until the target recall is reached, and verifies every candidate pair
against the full texts.

Three optimizations limit the cost of large groups of similar texts:

- Texts with identical shingle sets are deduplicated before indexing.
- A pair is assigned to the first tree that matches it, so it is verified and counted once.
- A large subtree is split into blocks. A pair of blocks forms a *tile*, compared in one task.

Most tiles of a large subtree can be skipped. When counting links, texts close to the subtree's
consensus are guaranteed to link to each other (see ``cores``), so only the rest are compared with
the whole subtree. When dropping duplicates, pairs within each block are compared first. After that,
only links involving members outside the subtree's largest class can change the result.
"""

import itertools
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, xxhash64

from tillsight.functions.draws import DEFAULT_SEED
from tillsight.functions.expressions import aliased_exprs
from tillsight.functions.frames import create_small_df, union_by_name
from tillsight.llm import cores, linking, shingles
from tillsight.llm.documents import (
    DOCUMENT_KEY,
    join_annotations,
    restore_columns,
    alias_passthrough_columns,
)
from tillsight.llm.linking import LinkCounter
from tillsight.llm.tasks import map_rows, apply_text_udf
from tillsight.operators.components import connected_components
from tillsight.operators.joins import lookup
from tillsight.session import target_parallelism
from tillsight.storage.scratch import materialize

_SUBTREE_KEYS = ("tree", "prefix")
_TILE_KEYS = (*_SUBTREE_KEYS, "low", "high")
_MEMBER_COLUMNS = ("node", "copies", "core", "block", "signature", "text")
# Salt the hash by tree so blocks differ and intra-block links quickly connect a large group.
_MEMBER_HASH = "xxhash64(tree, node)"
# Weights that hash a prefix to one integer, so prefixes can be compared in a single operation.
_PREFIX_WEIGHTS = shingles.odd_multipliers(256, seed=0, kind=np.uint64)


@dataclass(frozen=True)
class LSHForestSettings:
    """The similarity threshold, recall targets and index parameters of an LSH forest.

    ``recall`` is the minimum expected fraction of the corpus's links that the join finds. For any
    corpus, even a pair exactly at the ``threshold`` is found with probability at least
    ``pair_recall``. Blocks hold about ``block_rows`` texts or ``block_bytes``.

    Finding a core processes each text about four times, so subtrees of up to ``tiled_blocks``
    blocks are cheaper to compare tile by tile. Neither strategy misses a candidate pair.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.99999
    pair_recall: float = 0.9999
    trees: int = 32
    height: int = 8
    block_rows: int = 1024
    block_bytes: int = 4 * 2**20
    tiled_blocks: int = 4
    seed: int = DEFAULT_SEED

    def match_chance(
        self, similarity: float | np.ndarray, depth: int
    ) -> float | np.ndarray:
        """Return the probability that texts this similar share ``depth`` labels in some tree."""
        return 1 - (1 - similarity**depth) ** self.trees

    def blocks_for(self, row_count: str, total_size: str) -> str:
        """Build a SQL expression for the number of blocks needed for a row count and total size."""
        required_blocks = f"greatest(({row_count}) / {self.block_rows}, ({total_size}) / {self.block_bytes})"
        return f"int(least(ceil({required_blocks}), {row_count}))"


class _VerifiedPairs(NamedTuple):
    """The verified pairs assigned to one tile, as indices into its ``nodes``."""

    nodes: list[dict]
    copies: np.ndarray
    left: np.ndarray
    right: np.ndarray
    similarity: np.ndarray
    # For each pair, the expected number of equally similar pairs that the forest missed.
    missed: np.ndarray


# A function that converts a tile's links to rows, and the schema of those rows. Each row has two
# extra trailing fields: the number of pairs found and the estimated number missed.
_OutputSpec = tuple[Callable[[_VerifiedPairs], Iterable[tuple]], str]


def with_near_duplicates(
    documents: DataFrame, settings: LSHForestSettings = LSHForestSettings()
) -> DataFrame:
    """Add the near-duplicate annotations ``n_links``, ``class_id`` and ``kept``.

    ``n_links`` counts the other rows that meet the similarity threshold, including identical texts
    and duplicate rows. A class is a connected component of links. Its id is its smallest
    ``doc_id``, and that document is kept. Null ids sort last, and ties are broken by a hash of the
    text. Null texts and texts without words have no links and are kept. The threshold is inclusive.
    Texts are never truncated, and empty input produces empty output.
    """
    index = _LSHForestIndex(documents, settings)
    verified_counts = index.search(index.tiles_around_cores)
    link_counts = union_by_name(
        verified_counts, index.cores.withColumnRenamed("root", "other")
    )
    return join_annotations(
        documents,
        DOCUMENT_KEY,
        linking.assign_components(index.sketches, index.nodes, link_counts),
        n_links="coalesce(links, 0)",
        class_id="coalesce(root, key).id",
        kept="coalesce(root = key, true)",
    )


def drop_near_duplicates(
    documents: DataFrame, settings: LSHForestSettings = LSHForestSettings()
) -> DataFrame:
    """Keep exactly one row per near-duplicate class, preserving the input columns."""
    index = _LSHForestIndex(documents, settings)
    link_counts = index.search(_assign_diagonal_tiles)
    multi_block_members = index.members.filter("blocks > 1")
    if not multi_block_members.isEmpty():
        roots = connected_components(link_counts.select("node", "other"))
        link_counts = union_by_name(
            link_counts.select("node", "links"),
            roots.withColumnRenamed("root", "other"),
            index.compare(
                _assign_cross_class_tiles(multi_block_members, roots, settings)
            ),
        )
    components = linking.assign_components(index.sketches, index.nodes, link_counts)
    flag_exprs = {
        "kept": "coalesce(root = key, true)",
        "repeated": "coalesce(rows > 1, false)",
    }
    deduplicated_df = join_annotations(
        alias_passthrough_columns(documents), DOCUMENT_KEY, components, **flag_exprs
    ).filter("kept")
    # Dropping duplicate rows requires a second pass over the texts, which most corpora can skip.
    if not components.filter("rows > 1").isEmpty():
        distinct_df = deduplicated_df.filter("repeated").dropDuplicates(
            ["doc_id", "text"]
        )
        deduplicated_df = deduplicated_df.filter("NOT repeated").unionByName(
            distinct_df
        )
    return restore_columns(deduplicated_df, documents)


def similar_pairs(
    documents: DataFrame, settings: LSHForestSettings = LSHForestSettings()
) -> DataFrame:
    """Return similar pairs of distinct shingle sets as ``doc_id``, ``other_id`` and ``similarity``.

    Each set is identified by its smallest id. A large group of near duplicates produces very many
    pairs; ``with_near_duplicates`` counts them without listing them.
    """
    schema = "doc_id long, other_id long, similarity double"
    return (
        _LSHForestIndex(documents, settings)
        .search(_assign_all_tiles, (_emit_pairs, schema))
        .drop("pairs", "missed")
    )


class _LSHForestIndex:
    """An LSH forest over a corpus. After ``search``, ``depth`` is the selected prefix length.

    Pairs within the same core are counted in ``cores`` and excluded from all comparisons.
    """

    def __init__(self, documents: DataFrame, settings: LSHForestSettings):
        self.forest = settings
        self.depth = settings.height
        self.members: DataFrame | None = None
        self.cores = create_small_df(
            documents.sparkSession, [], cores.CORE_MEMBER_SCHEMA
        )
        self.texts = documents.selectExpr(f"{DOCUMENT_KEY} AS key", "text")
        sketched_df = self.texts.select("key", _sketch(settings).alias("sketch"))
        self.sketches = materialize(sketched_df.select("key", "sketch.*"))
        self.nodes = linking.deduplicate_nodes(
            self.sketches, signature="first(signature)", size="max(size)"
        )

    def search(
        self,
        assign_tiles: Callable[[DataFrame], DataFrame],
        output_spec: _OutputSpec | None = None,
    ) -> DataFrame:
        """Return the links found with the longest prefix that meets the recall target.

        Prefixes too long to satisfy ``pair_recall`` are skipped. Each search estimates its own
        recall by weighting a link with match probability p by 1 / p (Horvitz and Thompson, 1952).
        A corpus with many links near the threshold therefore gets shorter prefixes.
        """
        settings = self.forest
        for depth in range(settings.height, -1, -1):
            if settings.match_chance(settings.threshold, depth) >= settings.pair_recall:
                self.match(depth)
                links = self.compare(assign_tiles(self.members), output_spec)
                [recall] = links.selectExpr(
                    "try_divide(sum(pairs), sum(pairs + missed))"
                ).first()
                if recall is None or recall >= settings.recall:
                    break
        return links

    def match(self, depth: int) -> None:
        """Compute the ``members`` of the subtrees at this depth that have more than one node."""
        settings, self.depth = self.forest, depth
        prefix_expr = f"substring(signature, tree * {2 * settings.height} + 1, {2 * depth}) AS prefix"
        tree_expr = f"explode(sequence(0, {settings.trees - 1})) AS tree"
        leaves = self.nodes.selectExpr("*", tree_expr).selectExpr("*", prefix_expr)
        subtrees = materialize(
            leaves.groupBy(*_SUBTREE_KEYS)
            .agg(
                *aliased_exprs(
                    rows="count(*)",
                    size="sum(size)",
                    members="bit_xor(xxhash64(content))",
                )
            )
            .filter("rows > 1")
            # Deduplicate subtrees with identical members, since only the first can yield new pairs.
            .groupBy("rows", "size", "members")
            .agg(*aliased_exprs(first="min(struct(tree, prefix))"))
            .selectExpr("first.*", f"{settings.blocks_for('rows', 'size')} AS blocks")
        )
        members = lookup(
            leaves.select(*_SUBTREE_KEYS, "node", "size"), subtrees, _SUBTREE_KEYS
        )
        self.members = materialize(members)

    def tiles_around_cores(self, members: DataFrame) -> DataFrame:
        """Find the ``cores`` of large subtrees and return tiles covering all remaining pairs."""
        settings = self.forest
        is_large = col("blocks") > self.forest.tiled_blocks
        large_subtrees = members.filter(is_large)
        if large_subtrees.isEmpty():
            return _assign_all_tiles(members)
        keyed_df = large_subtrees.withColumn("crowd", xxhash64(*_SUBTREE_KEYS))
        self.cores = cores.find_core_members(
            keyed_df, self.nodes, self.texts, settings.threshold, settings.shingle_words
        )
        return union_by_name(
            _assign_all_tiles(members.filter(~is_large)),
            _assign_cross_class_tiles(large_subtrees, self.cores, settings),
        )

    def compare(
        self, tiled_df: DataFrame, output_spec: _OutputSpec | None = None
    ) -> DataFrame:
        """Replicate each text to the tiles of its ``block`` and ``partners``, and verify pairs."""
        depth, settings = self.depth, self.forest
        emit_rows, schema = output_spec or (
            _emit_link_counts,
            linking.LINK_COUNT_SCHEMA,
        )

        def verify_partition(rows: Iterable[tuple]) -> Iterator[tuple]:
            for tile_key, members in itertools.groupby(
                rows, lambda row: row[: len(_TILE_KEYS)]
            ):
                if links := _verify_candidate_pairs(
                    tile_key,
                    [row[len(_TILE_KEYS) :] for row in members],
                    depth,
                    settings,
                ):
                    yield from emit_rows(links)

        assignments = (
            tiled_df.groupBy("node")
            .agg(
                *aliased_exprs(
                    places="collect_list(struct(tree, prefix, block, partners))"
                )
            )
            .join(self.nodes, "node")
            .join(self.cores.select("node", "root"), "node", "left")
            .withColumn("core", expr("xxhash64(coalesce(root, node))"))
            .selectExpr("node AS key", "copies", "core", "signature", "places")
        )
        tiles = (
            lookup(self.texts, materialize(assignments), ["key"], spread_by=())
            .dropDuplicates(["key"])
            .selectExpr(
                "key AS node", "copies", "core", "signature", "text", "inline(places)"
            )
            .selectExpr("*", "explode(sequence(partners[0], partners[1])) AS partner")
            .selectExpr(
                "*", "least(block, partner) AS low", "greatest(block, partner) AS high"
            )
            .select(*_TILE_KEYS, *_MEMBER_COLUMNS)
            .repartition(target_parallelism(tiled_df.sparkSession), *_TILE_KEYS)
            .sortWithinPartitions(*_TILE_KEYS, "node")
        )
        return materialize(
            map_rows(tiles, verify_partition, f"{schema}, pairs long, missed double")
        )


def _sketch(settings: LSHForestSettings) -> Column:
    """Compute a text's shingle set digest, MinHash signature and length; null if it has no words."""
    permutations = shingles.odd_multipliers(
        settings.trees * settings.height, settings.seed
    )

    def compute_sketch(text: str) -> tuple | None:
        shingle_hashes = shingles.shingle_set(text, settings.shingle_words)
        if not len(shingle_hashes):
            return None
        signature = shingles.signature(shingle_hashes, permutations)
        return xxhash.xxh3_128_digest(shingle_hashes), signature.tobytes(), len(text)

    return_type = pa.struct(
        {"content": pa.binary(), "signature": pa.binary(), "size": pa.int64()}
    )
    return apply_text_udf(compute_sketch, return_type)


def _assign_diagonal_tiles(members: DataFrame) -> DataFrame:
    """Add each member's ``block`` and an inclusive ``partners`` range covering only that block."""
    block = f"pmod({_MEMBER_HASH}, blocks)"
    return members.select(
        "*", *aliased_exprs(block=block, partners=f"array({block}, {block})")
    )


def _assign_all_tiles(members: DataFrame) -> DataFrame:
    return _assign_diagonal_tiles(members).withColumn(
        "partners", expr("array(0, blocks - 1)")
    )


def _assign_cross_class_tiles(
    members: DataFrame, roots: DataFrame, settings: LSHForestSettings
) -> DataFrame:
    """Assign tiles that skip pairs within each subtree's largest class.

    Members outside that class take the first blocks, and only those are compared with every block.
    """
    members = lookup(members, roots, ["node"], "left", spread_by=["tree"])
    members = members.withColumn("root", coalesce("root", "node"))
    outer_blocks = settings.blocks_for("rows - main.rows", "size - main.size")
    inner_blocks = settings.blocks_for("main.rows", "main.size")
    layout_exprs = aliased_exprs(
        main="main.root", outer_blocks=outer_blocks, inner_blocks=inner_blocks
    )
    block_layouts = (
        members.groupBy(*_SUBTREE_KEYS, "root")
        .agg(*aliased_exprs(rows="count(*)", size="sum(size)"))
        .groupBy(*_SUBTREE_KEYS)
        .agg(
            *aliased_exprs(
                main="max(struct(rows, size, root))", rows="sum(rows)", size="sum(size)"
            )
        )
        .select(*_SUBTREE_KEYS, *layout_exprs)
        .filter("outer_blocks > 0")
    )
    inner_block_id = f"outer_blocks + pmod({_MEMBER_HASH}, inner_blocks)"
    outer_block_id = f"pmod({_MEMBER_HASH}, outer_blocks)"
    return lookup(members, materialize(block_layouts), _SUBTREE_KEYS).selectExpr(
        "*",
        f"IF(root = main, {inner_block_id}, {outer_block_id}) AS block",
        "array(0, outer_blocks - 1 + IF(root = main, 0, inner_blocks)) AS partners",
    )


def _verify_candidate_pairs(
    tile_key: tuple, members: list[tuple], depth: int, settings: LSHForestSettings
) -> _VerifiedPairs | None:
    tree, _, low, high = tile_key
    nodes, copies, core_ids, blocks, signatures, texts = zip(*members)
    labels = np.frombuffer(b"".join(signatures), np.uint16).reshape(
        len(nodes), settings.trees, -1
    )
    prefixes = (labels[..., :depth] @ _PREFIX_WEIGHTS[:depth]).T.copy()

    is_candidate = np.triu(np.not_equal.outer(blocks, blocks) | (low == high), 1)
    is_candidate &= np.not_equal.outer(core_ids, core_ids)
    for earlier_prefixes in prefixes[:tree]:
        is_candidate &= earlier_prefixes[:, None] != earlier_prefixes
    candidates = np.flatnonzero(is_candidate.any(axis=0) | is_candidate.any(axis=1))
    if not len(candidates):
        return None

    shingle_sets = [
        shingles.shingle_set(texts[i], settings.shingle_words) for i in candidates
    ]
    sizes = np.array(list(map(len, shingle_sets)), np.int32)
    intersections = shingles.pairwise_intersection_sizes(shingle_sets)
    similarity = intersections / (sizes[:, None] + sizes - intersections)
    is_match = is_candidate[np.ix_(candidates, candidates)] & (
        similarity >= settings.threshold
    )
    left, right = (candidates[indices] for indices in is_match.nonzero())
    missed = 1 / settings.match_chance(similarity[is_match], depth) - 1
    return _VerifiedPairs(
        nodes, np.array(copies), left, right, similarity[is_match], missed
    )


def _emit_link_counts(links: _VerifiedPairs) -> Iterator[tuple]:
    counter = LinkCounter(links.copies)
    counter.add(links.left, links.right)
    pairs = np.bincount(links.left, minlength=len(links.nodes))
    missed = np.bincount(links.left, links.missed, len(links.nodes))
    for i in counter.links.nonzero()[0]:
        yield links.nodes[i], counter.links[i], links.nodes[counter.roots[i]], pairs[
            i
        ], missed[i]


def _emit_pairs(links: _VerifiedPairs) -> Iterator[tuple]:
    for i, (left, right) in enumerate(zip(links.left, links.right)):
        ids = links.nodes[left]["id"], links.nodes[right]["id"]
        yield *ids, links.similarity[i], 1, links.missed[i]
