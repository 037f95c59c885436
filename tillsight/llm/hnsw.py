"""A hierarchical navigable small-world (HNSW) index (Malkov and Yashunin, 2020) over one shard.

Vectors must have unit length and be in random order. Layer 0 contains all of them, and each higher
layer contains the first sixteenth of the layer below. Insertions and searches are batched so that
the inner loops are vectorized in NumPy.
"""

from typing import NamedTuple

import numpy as np

DEGREE = 32
_NEW_LINKS = DEGREE // 2
_BUILD_BEAM_WIDTH = 48
_INSERT_BATCH_SIZE = 512
# Allowance for rounding error in single-precision cosine similarity.
_ROUNDING_TOLERANCE = 1e-4


class Graph(NamedTuple):
    """An HNSW graph of single-precision ``vectors`` and per-layer adjacency lists padded with -1."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray) -> "Graph":
        """Build the graph from the top layer down."""
        upper_size = -(-len(vectors) // _NEW_LINKS)
        upper_layers = (
            cls.build(vectors[:upper_size]).layers if len(vectors) > _NEW_LINKS else []
        )
        graph = cls(
            vectors, [np.full((len(vectors), DEGREE), -1, np.int32), *upper_layers]
        )
        inserted = 1
        while inserted < len(vectors):
            batch = np.arange(
                inserted, min(2 * inserted, inserted + _INSERT_BATCH_SIZE, len(vectors))
            )
            graph.insert(batch)
            inserted += len(batch)
        return graph

    def within(
        self,
        queries: np.ndarray,
        threshold: float,
        beam: int,
        query_nodes: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return a query-by-node mask of matches found at the cosine ``threshold``, up to rounding.

        Queries that are already in the graph use their ``query_nodes`` as entry points. A beam at
        least as wide as the graph falls back to an exhaustive scan.
        """
        min_cosine = threshold - _ROUNDING_TOLERANCE
        if beam >= len(self.vectors):
            return queries @ self.vectors.T >= min_cosine
        entry_points = self.descend(queries) if query_nodes is None else query_nodes
        nodes, cosines = self.search_layer(0, queries, entry_points, beam)
        matches = np.zeros((len(queries), len(self.vectors)), bool)
        rows, columns = (cosines >= min_cosine).nonzero()
        matches[rows, nodes[rows, columns]] = True
        dense_queries = np.flatnonzero(np.bincount(rows) >= min(beam, _NEW_LINKS // 2))
        if len(dense_queries):
            matches[dense_queries] = self.flood(
                queries[dense_queries], matches[dense_queries], min_cosine
            )
        return matches

    def descend(self, queries: np.ndarray) -> np.ndarray:
        """Find each query's layer 0 entry point by greedy search through the upper layers."""
        entry_points = np.zeros(len(queries), int)
        for level in range(len(self.layers) - 1, 0, -1):
            entry_points = self.search_layer(level, queries, entry_points, beam=1)[0][
                :, 0
            ]
        return entry_points

    def search_layer(
        self, level: int, queries: np.ndarray, entry_points: np.ndarray, beam: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``beam`` nearest nodes found for each query and their cosines, unsorted."""
        layer = self.layers[level]
        active = np.arange(len(queries))
        nodes = np.full((len(queries), beam), -1)
        cosines = np.full((len(queries), beam), -np.inf, np.float32)
        nodes[:, 0], cosines[:, 0] = entry_points, (
            self.vectors[entry_points] * queries
        ).sum(axis=1)
        unexpanded = cosines.copy()
        # The extra column is a sentinel for the -1 padding.
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[:, -1] = visited[active, entry_points] = True
        while len(active := active[unexpanded[active].max(axis=1) > -np.inf]):
            best = unexpanded[active].argmax(axis=1)
            unexpanded[active, best] = -np.inf
            neighbours = layer[nodes[active, best]]
            new_cosines = self.cosines(queries[active], neighbours)
            new_cosines[visited[active[:, None], neighbours]] = -np.inf
            visited[active[:, None], neighbours] = True
            top_k = np.hstack([cosines[active], new_cosines]).argpartition(
                DEGREE, axis=1
            )[:, DEGREE:]
            for state, updates in (
                (nodes, neighbours),
                (cosines, new_cosines),
                (unexpanded, new_cosines),
            ):
                state[active] = np.take_along_axis(
                    np.hstack([state[active], updates]), top_k, axis=1
                )
        return nodes, cosines

    def flood(
        self, queries: np.ndarray, matches: np.ndarray, min_cosine: float
    ) -> np.ndarray:
        """Extend ``matches`` by breadth-first search along links in both directions, with no cap.

        The search also traverses near misses. Queries are batched in a bitset, one bit per query.
        """
        layer = self.layers[0]
        traversal_threshold = 2 * min_cosine - 1
        frontier = np.packbits(
            np.pad(matches.T, ((0, 1), (0, -len(queries) % 64))), axis=1
        )
        frontier = np.ascontiguousarray(frontier).view(np.uint64)
        visited = frontier.copy()
        while len(sources := np.flatnonzero(frontier.any(axis=1))):
            discovered = np.zeros_like(frontier)
            predecessors = np.flatnonzero(frontier.any(axis=1)[layer].any(axis=1))
            discovered[predecessors] = np.bitwise_or.reduce(
                frontier[layer[predecessors]], axis=1
            )
            np.bitwise_or.at(discovered, layer[sources], frontier[sources, None])
            discovered &= ~visited
            visited |= discovered
            candidates = np.flatnonzero(discovered[:-1].any(axis=1))
            bits = np.unpackbits(discovered[candidates].view(np.uint8), axis=1).view(
                bool
            )
            cosines = self.vectors[candidates] @ queries.T
            bits[:, : len(queries)] &= cosines >= traversal_threshold
            matches[:, candidates] |= (
                bits[:, : len(queries)] & (cosines >= min_cosine)
            ).T
            frontier = np.zeros_like(frontier)
            frontier[candidates] = np.packbits(bits, axis=1).view(np.uint64)
        return matches

    def insert(self, batch: np.ndarray) -> None:
        """Insert consecutive nodes into layer 0, linking them to earlier nodes and each other."""
        layer = self.layers[0]
        queries = self.vectors[batch]
        entry_points = self.descend(queries)
        nodes, cosines = self.search_layer(
            0, queries, entry_points * (entry_points < batch[0]), _BUILD_BEAM_WIDTH
        )
        batch_cosines = np.where(batch[:, None] > batch, queries @ queries.T, -np.inf)
        nodes = np.hstack([nodes, np.where(batch_cosines > -np.inf, batch, -1)])
        nearest = (-np.hstack([cosines, batch_cosines])).argpartition(
            _BUILD_BEAM_WIDTH, axis=1
        )[:, :_BUILD_BEAM_WIDTH]
        selected = self.diverse(
            batch, np.take_along_axis(nodes, nearest, axis=1), _NEW_LINKS
        )
        layer[batch, :_NEW_LINKS] = selected

        # Order reverse links by rank, so a hub node prioritizes the nodes that rank it highest.
        ranks, sources = (selected.T >= 0).nonzero()
        order = selected[sources, ranks].argsort(kind="stable")
        link_targets = selected[sources, ranks][order]
        sources = batch[sources[order]]
        targets, first_indices, rows = np.unique(
            link_targets, return_index=True, return_inverse=True
        )
        slots = np.arange(len(link_targets)) - first_indices[rows]
        within_limit = slots < _NEW_LINKS
        reverse_links = np.full((len(targets), slots[within_limit].max() + 1), -1)
        reverse_links[rows[within_limit], slots[within_limit]] = sources[within_limit]
        links = -np.sort(-np.hstack([layer[targets], reverse_links]), axis=1)
        overflow_rows = np.flatnonzero(links[:, DEGREE] >= 0)
        for start in range(0, len(overflow_rows), _INSERT_BATCH_SIZE):
            chunk = overflow_rows[start : start + _INSERT_BATCH_SIZE]
            links[chunk, :DEGREE] = self.diverse(targets[chunk], links[chunk], DEGREE)
        layer[targets] = links[:, :DEGREE]

    def diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, count: int
    ) -> np.ndarray:
        """Select ``count`` neighbours per node, preferring those nearer to it than to prior picks."""
        cosines = np.where(
            candidates < 0, -np.inf, self.cosines(self.vectors[nodes], candidates)
        )
        order = (-cosines).argsort(axis=1, kind="stable")
        candidates, cosines = (
            np.take_along_axis(arr, order, axis=1) for arr in (candidates, cosines)
        )
        candidate_vectors = self.vectors[candidates]
        dominates = (
            candidate_vectors @ candidate_vectors.transpose(0, 2, 1) > cosines[:, None]
        )
        preferred = candidates >= 0
        for rank in range(candidates.shape[1] - 1):
            remaining = slice(rank + 1, None)
            preferred[:, remaining] &= ~(
                dominates[:, rank, remaining] & preferred[:, rank, None]
            )
        best = (~preferred).argsort(axis=1, kind="stable")[:, :count]
        return np.take_along_axis(candidates, best, axis=1)

    def cosines(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Compute the cosine similarity between each query and its row of ``nodes``."""
        return (self.vectors.take(nodes, axis=0) @ queries[..., None])[..., 0]
