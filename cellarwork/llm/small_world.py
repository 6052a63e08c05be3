"""A hierarchical navigable small-world (HNSW) graph over the unit vectors of one shard.

Follows Malkov and Yashunin (2018), vectorized for NumPy: queries are searched and nodes are
inserted in batches.
"""

import numpy as np

NO_NODE = -1
INSERT_BATCH_SIZE = 256
BUILD_BEAM_WIDTH = 40


class SmallWorldGraph:
    """HNSW graph. Vectors must be in random order, as each layer is a prefix of the one below."""

    def __init__(self, vectors: np.ndarray, degree: int) -> None:
        self.vectors = vectors.astype(np.float32)
        self.degree = degree
        self.layers = [np.full((len(vectors), 2 * degree), NO_NODE)]
        while size := len(self.layers[-1]) // degree:
            self.layers.append(np.full((size, degree), NO_NODE))
        inserted = 1
        while inserted < len(vectors):
            batch = np.arange(
                inserted, min(2 * inserted, inserted + INSERT_BATCH_SIZE, len(vectors))
            )
            self._insert(batch)
            inserted += len(batch)

    def search(
        self, queries: np.ndarray, beam: int, hints: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the ``beam`` nearest nodes found per query. ``hints`` are extra entry points."""
        queries = queries.astype(np.float32)
        nearest = np.zeros((len(queries), 1), int)
        for layer in self.layers[:0:-1]:
            nearest = self._beam_search(layer, queries, nearest, 1)
        if hints is not None:
            nearest = np.column_stack(
                [nearest, np.where(hints == nearest[:, 0], NO_NODE, hints)]
            )
        return self._beam_search(self.layers[0], queries, nearest, beam)

    def similarities(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return each query's cosine similarity to its row of nodes, or -inf for ``NO_NODE``."""
        columns = queries.astype(np.float32, copy=False)[:, :, None]
        return np.where(
            nodes == NO_NODE, -np.inf, (self.vectors.take(nodes, 0) @ columns)[:, :, 0]
        )

    def _beam_search(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> np.ndarray:
        """Search one layer, expanding the best unexpanded node in each beam until none remain."""
        nodes = _pad_nodes(entry_points, beam)
        scores = self.similarities(queries, nodes)
        nodes, scores = _select_top_k(scores, beam, nodes, scores)
        is_unexpanded = nodes != NO_NODE
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[:, NO_NODE] = True
        np.put_along_axis(visited, nodes, True, axis=1)
        while len(active := np.flatnonzero(is_unexpanded.any(axis=1))):
            best = is_unexpanded[active].argmax(axis=1)
            is_unexpanded[active, best] = False
            neighbors = layer[nodes[active, best]]
            neighbors[visited[active[:, None], neighbors]] = NO_NODE
            visited[active[:, None], neighbors] = True
            merged = np.hstack(
                [scores[active], self.similarities(queries[active], neighbors)]
            )
            nodes[active], is_unexpanded[active], scores[active] = _select_top_k(
                merged,
                beam,
                np.hstack([nodes[active], neighbors]),
                np.hstack([is_unexpanded[active], neighbors != NO_NODE]),
                merged,
            )
        return nodes

    def _insert(self, batch: np.ndarray) -> None:
        """Insert a batch of nodes, comparing them pairwise as graph search cannot reach them yet."""
        queries = self.vectors[batch]
        pairwise_scores = queries @ queries.T
        nearest = np.zeros((len(batch), 1), int)
        for layer in reversed(self.layers):
            count = np.searchsorted(batch, len(layer))
            nearest = self._beam_search(
                layer, queries, nearest, BUILD_BEAM_WIDTH if count else 1
            )
            if count:
                new_nodes = batch[:count]
                earlier = np.where(new_nodes < new_nodes[:, None], new_nodes, NO_NODE)
                scores = np.where(
                    earlier == NO_NODE, -np.inf, pairwise_scores[:count, :count]
                )
                (peers,) = _select_top_k(scores, self.degree, earlier)
                neighbors = self._diverse(
                    new_nodes, np.hstack([nearest[:count], peers]), self.degree
                )
                layer[new_nodes, : neighbors.shape[1]] = neighbors
                self._link_back(layer, new_nodes, neighbors)

    def _link_back(
        self, layer: np.ndarray, new_nodes: np.ndarray, neighbors: np.ndarray
    ) -> None:
        """Add reverse edges to the new nodes and prune neighbor lists over the degree limit."""
        rows, columns = np.nonzero(neighbors != NO_NODE)
        order = np.argsort(neighbors[rows, columns], kind="stable")
        sources = new_nodes[rows[order]]
        edge_targets = neighbors[rows, columns][order]
        targets, starts, inverse = np.unique(
            edge_targets, return_index=True, return_inverse=True
        )
        slots = np.arange(len(edge_targets)) - starts[inverse]
        incoming = np.full((len(targets), slots.max() + 1), NO_NODE)
        incoming[inverse, slots] = sources
        merged = -np.sort(-np.hstack([layer[targets], incoming]), axis=1)
        max_degree = layer.shape[1]
        layer[targets] = merged[:, :max_degree]
        oversized = np.flatnonzero(merged[:, max_degree] != NO_NODE)
        for start in range(0, len(oversized), INSERT_BATCH_SIZE):
            batch = oversized[start : start + INSERT_BATCH_SIZE]
            layer[targets[batch]] = self._diverse(
                targets[batch], merged[batch], max_degree
            )

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, count: int
    ) -> np.ndarray:
        """Select up to ``count`` neighbors per node with the HNSW diversity heuristic.

        Candidates are considered nearest first, and dropped if they are closer to an already
        selected neighbor than to the node.
        """
        scores = self.similarities(self.vectors[nodes], candidates)
        candidates, scores = _select_top_k(
            scores, candidates.shape[1], candidates, scores
        )
        vectors = self.vectors[candidates]
        dominates = np.triu(
            vectors @ vectors.transpose(0, 2, 1) > scores[:, None, :], k=1
        )
        is_selected = candidates != NO_NODE
        for rank in range(candidates.shape[1]):
            is_selected &= ~(dominates[:, rank] & is_selected[:, rank, None])
        selected = np.where(is_selected, candidates, NO_NODE)
        return _select_top_k(np.where(is_selected, scores, -np.inf), count, selected)[0]


def _select_top_k(
    scores: np.ndarray, count: int, *arrays: np.ndarray
) -> list[np.ndarray]:
    """Return the ``count`` highest-scoring entries from each row of each array."""
    order = np.argsort(-scores, axis=1, kind="stable")[:, :count]
    flat_indices = order + scores.shape[1] * np.arange(len(scores))[:, None]
    return [array.take(flat_indices) for array in arrays]


def _pad_nodes(nodes: np.ndarray, width: int) -> np.ndarray:
    return np.pad(
        nodes, [(0, 0), (0, max(width - nodes.shape[1], 0))], constant_values=NO_NODE
    )
