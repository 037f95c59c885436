"""Cluster near-duplicate embeddings by cosine similarity, using one HNSW index per shard.

Identical vectors are deduplicated, the remaining vectors of each label are hash-partitioned into
shards of bounded size, and each shard is indexed once. Every pair of shards is then compared in a
task, where one queries the other's index. The task first measures recall against brute force and
widens the beam until the target is met. Candidates are verified in double precision, and the
resulting links are merged into connected components.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillsight.functions.draws import DEFAULT_SEED
from tillsight.functions.expressions import aliased_exprs
from tillsight.llm import linking
from tillsight.llm.documents import join_annotations, row_key
from tillsight.llm.hnsw import DEGREE, Graph
from tillsight.llm.linking import LinkCounter
from tillsight.operators.joins import lookup
from tillsight.session import target_parallelism
from tillsight.storage.scratch import materialize

_KEY = row_key("vec_id", "label, embedding, size(embedding)")
_IS_VALID_VECTOR = (
    "label IS NOT NULL AND exists(embedding, x -> x <> 0) "
    "AND forall(embedding, x -> abs(x) < double('inf'))"
)
_QUERY_BATCH_SIZE = 256


@dataclass(frozen=True)
class GraphSearchSettings:
    """The ``cosine`` similarity threshold, plus shard sizing and recall tuning settings.

    A shard holds about ``shard_rows`` vectors or ``shard_values`` vector elements, whichever limit
    is reached first.
    """

    cosine: float = 0.98
    recall: float = 0.99
    first_beam: int = 16
    audit_queries: int = 128
    shard_rows: int = 16_384
    shard_values: int = 2**22
    seed: int = DEFAULT_SEED


def with_embedding_duplicates(
    vectors: DataFrame, settings: GraphSearchSettings = GraphSearchSettings()
) -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``kept`` to rows of ``vec_id, embedding, label``.

    Only vectors with the same label and dimension are compared. ``n_links`` counts the other rows
    found to meet the cosine threshold, including identical vectors and duplicate rows. A
    component's id is its smallest ``vec_id`` (nulls last), and that vector is kept; duplicate rows
    get the same result. A vector has no links if its label is null, or if it is null, empty, all
    zeros or contains a null or non-finite element. Other columns pass through unchanged, and empty
    input produces empty output.
    """
    content_hash = (
        "struct(xxhash64(label, embedding) AS a, xxhash64(embedding, label) AS b)"
    )
    keyed_df = vectors.selectExpr(
        f"{_KEY} AS key",
        f"IF({_IS_VALID_VECTOR}, {content_hash}, NULL) AS content",
        "label",
        "embedding",
    )
    nodes = linking.deduplicate_nodes(
        keyed_df,
        family="first(struct(label, size(embedding) AS length))",
        embedding="first(embedding)",
    )
    link_counts = materialize(
        _search_shards(materialize(_index_shards(nodes, settings)), settings)
    )
    return join_annotations(
        vectors,
        _KEY,
        linking.assign_components(keyed_df, nodes, link_counts),
        n_links="coalesce(links, 0)",
        component_id="coalesce(root, key).id",
        kept="coalesce(root = key, true)",
    )


def tune_beam_width(
    graph: Graph, queries: np.ndarray, settings: GraphSearchSettings
) -> int:
    """Double the beam width until mean recall against brute force meets the target, and return it.

    Most real queries have no match and say nothing about recall, so the sample also includes
    synthetic probes: indexed vectors rotated in a random direction to the similarity threshold.
    """
    rng = np.random.default_rng(settings.seed)
    base_vectors = graph.vectors[: settings.audit_queries]
    orthogonal = rng.normal(size=base_vectors.shape)
    orthogonal -= base_vectors * (orthogonal * base_vectors).sum(axis=1, keepdims=True)
    orthogonal /= (
        np.linalg.norm(orthogonal, axis=1, keepdims=True) + np.finfo(float).tiny
    )
    probes = (
        settings.cosine * base_vectors + np.sqrt(1 - settings.cosine**2) * orthogonal
    )
    sample = np.vstack([queries[-settings.audit_queries :], probes]).astype(np.float32)

    ground_truth = graph.within(sample, settings.cosine, beam=len(graph.vectors))
    sample = sample[ground_truth.any(axis=1)]
    ground_truth = ground_truth[ground_truth.any(axis=1)]
    beam = settings.first_beam
    while len(sample) and beam < len(graph.vectors):
        true_positives = graph.within(sample, settings.cosine, beam) & ground_truth
        if (
            true_positives.sum(axis=1) / ground_truth.sum(axis=1)
        ).mean() >= settings.recall:
            break
        beam *= 2
    return beam


def _index_shards(nodes: DataFrame, settings: GraphSearchSettings) -> DataFrame:
    """Shard and index the nodes, adding ``shard``, sort key ``place`` and packed ``neighbours``."""
    shard_capacity = (
        f"least({settings.shard_rows}, {settings.shard_values} / family.length)"
    )
    shard_counts = nodes.groupBy("family").agg(
        *aliased_exprs(shards=f"int(ceil(count(*) / {shard_capacity}))")
    )
    sharded_df = lookup(
        nodes, materialize(shard_counts), ["family"], spread_by=["content"]
    ).selectExpr(
        "family",
        "shards",
        "int(pmod(content.a, shards)) AS shard",
        "content.b AS place",
        "node",
        "copies",
        "embedding",
    )

    def build_index(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("place")
        layers = Graph.build(_normalize_embeddings(shard).astype(np.float32)).layers
        neighbours = [
            b"".join(layer[i].tobytes() for layer in layers if i < len(layer))
            for i in range(len(shard))
        ]
        return shard.append_column("neighbours", pa.array(neighbours, pa.binary()))

    schema = sharded_df.selectExpr("*", "binary(NULL) AS neighbours").schema
    partitioned_df = sharded_df.repartition(
        target_parallelism(nodes.sparkSession), "family", "shard"
    )
    return partitioned_df.groupBy("family", "shard").applyInArrow(build_index, schema)


def _search_shards(indexed_df: DataFrame, settings: GraphSearchSettings) -> DataFrame:
    """Count links within each shard and between shards with the same label and dimension."""

    def compare_shards(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("shard", "ascending"), ("place", "ascending")])
        index_size = pc.sum(pc.equal(tile["shard"], tile["low"])).as_py()
        query_offset = index_size if tile["low"][0] != tile["high"][0] else 0
        counter = LinkCounter(tile["copies"].to_numpy())
        if index_size and query_offset < len(tile):
            _link_neighbours(
                counter,
                _normalize_embeddings(tile),
                tile["neighbours"][:index_size],
                query_offset,
                settings,
            )
        linked = counter.links.nonzero()[0]
        # Label each component with its smallest node to minimize the merging needed across tasks.
        keys = tile.select(["node"]).flatten()
        sort_keys = [(name, "ascending") for name in keys.schema.names]
        key_order = pc.sort_indices(keys, sort_keys).to_numpy()
        roots, first_indices = np.unique(counter.roots[key_order], return_index=True)
        min_nodes = key_order[first_indices[roots.searchsorted(counter.roots[linked])]]
        columns = [
            tile["node"].take(linked),
            counter.links[linked],
            tile["node"].take(min_nodes),
        ]
        return pa.table(columns, ["node", "links", "other"])

    return (
        indexed_df.selectExpr("*", "explode(sequence(0, shards - 1)) AS partner")
        .selectExpr(
            "* EXCEPT (neighbours)",
            "IF(shard <= partner, neighbours, NULL) AS neighbours",
            "least(shard, partner) AS low",
            "greatest(shard, partner) AS high",
        )
        .repartition(
            target_parallelism(indexed_df.sparkSession), "family", "low", "high"
        )
        .groupBy("family", "low", "high")
        .applyInArrow(compare_shards, linking.LINK_COUNT_SCHEMA)
    )


def _link_neighbours(
    counter: LinkCounter,
    vectors: np.ndarray,
    packed_neighbours: pa.Array,
    query_offset: int,
    settings: GraphSearchSettings,
) -> None:
    """Query the leading rows' index with rows from ``query_offset`` on and count verified links."""
    vectors_f32 = vectors.astype(np.float32)
    adjacency = [
        np.frombuffer(buffer, np.int32).reshape(-1, DEGREE)
        for buffer in packed_neighbours.to_pylist()
    ]
    layers = [
        np.array([links[level] for links in adjacency if len(links) > level])
        for level in range(len(adjacency[0]))
    ]
    graph = Graph(vectors_f32[: len(adjacency)], layers)
    beam = tune_beam_width(graph, vectors_f32[query_offset:], settings)
    for start in range(query_offset, len(vectors), _QUERY_BATCH_SIZE):
        query_ids = np.arange(start, min(start + _QUERY_BATCH_SIZE, len(vectors)))
        matches = graph.within(
            vectors_f32[query_ids],
            settings.cosine,
            beam,
            None if query_offset else query_ids,
        )
        candidates = np.flatnonzero(matches.any(axis=0))
        verified = matches[:, candidates] & (
            vectors[query_ids] @ vectors[candidates].T >= settings.cosine
        )
        rows, columns = (verified & (query_ids[:, None] > candidates)).nonzero()
        counter.add(query_ids[rows], candidates[columns])


def _normalize_embeddings(table: pa.Table) -> np.ndarray:
    values = (
        pc.list_flatten(table["embedding"])
        .to_numpy()
        .astype(float)
        .reshape(len(table), -1)
    )
    # Rescale first to avoid overflow or underflow when computing the norm.
    values /= np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)
