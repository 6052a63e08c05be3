"""Cosine similarity range search within one shard, with recall validated against brute force."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from cellarwork.llm.components import union_sets
from cellarwork.llm.small_world import INSERT_BATCH_SIZE, SmallWorldGraph

SYNTHETIC_PROBES = 128
PROBES_PER_BLOCK = 16


class Hits(NamedTuple):
    """Boolean match matrix for a subset of queries (rows) and shard members (columns)."""

    queries: np.ndarray
    members: np.ndarray
    is_linked: np.ndarray


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize rows in double precision, scaling by a power of two first to avoid overflow."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    scaled = np.ldexp(vectors.astype(np.float64), -exponents)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


class ShardIndex:
    """HNSW range search index that increases its beam width until it meets the recall target.

    The beam holds a limited number of nodes, but a query may have thousands of near-duplicates.
    Any two of those are within twice the threshold angle, so members connected by edges that short
    form a cluster. A query that close to any member is verified against the whole cluster.
    """

    def __init__(
        self,
        vectors: np.ndarray,
        min_cosine: float,
        min_recall: float,
        degree: int,
        beam: int,
    ) -> None:
        self.vectors = vectors
        self.min_cosine = min_cosine
        self.min_recall = min_recall
        self.beam = beam
        self._graph = SmallWorldGraph(vectors, degree)
        self._near = 2 * min_cosine**2 - 1 - 100 * np.finfo(np.float32).eps
        self._clump_of = self._clumps()
        self._by_clump = np.argsort(self._clump_of, kind="stable")
        self._starts = np.searchsorted(
            self._clump_of[self._by_clump], np.arange(len(vectors) + 1)
        )
        if beam < len(vectors):
            self.search(self._planted_probes(), probes=SYNTHETIC_PROBES)

    def search(
        self,
        queries: np.ndarray,
        hints: np.ndarray | None = None,
        probes: int = PROBES_PER_BLOCK,
    ) -> list[Hits]:
        """Return matches for a block of unit-length queries, verified in double precision.

        A sample of ``probes`` queries is also searched by brute force to estimate recall. Until it
        reaches ``min_recall``, the beam width doubles for this and all later blocks. Once the width
        reaches the shard size, the search falls back to brute force.
        """
        probe_ids = np.unique(np.linspace(0, len(queries) - 1, probes).astype(int))
        expected = self._verify(queries[probe_ids], self.vectors).sum(axis=1)
        probe_ids = probe_ids[expected > 0]
        expected = expected[expected > 0]
        while self.beam < len(self.vectors):
            hits = list(self._walk(queries, hints))
            match_counts = np.zeros(len(queries))
            for hit in hits:
                match_counts[hit.queries] += hit.is_linked.sum(axis=1)
            if (match_counts[probe_ids] / expected).sum() >= self.min_recall * len(
                probe_ids
            ):
                return hits
            self.beam *= 2
        all_indices = np.arange(len(queries)), np.arange(len(self.vectors))
        return [Hits(*all_indices, self._verify(queries, self.vectors))]

    def _verify(self, queries: np.ndarray, members: np.ndarray) -> np.ndarray:
        return queries @ members.T >= self.min_cosine

    def _walk(self, queries: np.ndarray, hints: np.ndarray | None) -> Iterator[Hits]:
        neighbors = self._graph.search(queries, self.beam, hints)
        rows, columns = np.nonzero(
            self._graph.similarities(queries, neighbors) >= self._near
        )
        pair_keys = np.unique(
            self._clump_of[neighbors[rows, columns]] * len(queries) + rows
        )
        pair_clusters, pair_queries = np.divmod(pair_keys, len(queries))
        clusters, starts = np.unique(pair_clusters, return_index=True)
        for cluster, query_ids in zip(clusters, np.split(pair_queries, starts[1:])):
            members = self._by_clump[self._starts[cluster] : self._starts[cluster + 1]]
            yield Hits(
                query_ids,
                members,
                self._verify(queries[query_ids], self.vectors[members]),
            )

    def _clumps(self) -> np.ndarray:
        roots = np.arange(len(self.vectors))
        for start in range(0, len(roots), INSERT_BATCH_SIZE):
            batch = slice(start, start + INSERT_BATCH_SIZE)
            edges = self._graph.layers[0][batch]
            is_near = self._graph.similarities(self.vectors[batch], edges) >= self._near
            union_sets(roots, start + np.nonzero(is_near)[0], edges[is_near])
        return roots

    def _planted_probes(self) -> np.ndarray:
        """Generate worst-case probes by perturbing members by just under the threshold angle."""
        rng = np.random.default_rng(len(self.vectors))
        samples = rng.choice(self.vectors, SYNTHETIC_PROBES)
        noise = normalize_vectors(rng.normal(size=samples.shape))
        return normalize_vectors(
            samples + 0.99 * np.sqrt(1 - self.min_cosine**2) * noise
        )
