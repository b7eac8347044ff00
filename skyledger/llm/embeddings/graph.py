"""Flat per-shard neighbour graph with robust pruning (Subramanya et al., 2019) and greedy range search."""

from __future__ import annotations

import numpy as np

from skyledger.llm.embeddings.vectors import paired_dot_products

_QUERIES_PER_BATCH = 128
_ROUNDING_MARGIN = 1e-4


def build_pruned_neighbours(
    unit_vectors: np.ndarray, degree: int, alpha: float
) -> np.ndarray:
    """Return the row indices of up to ``degree`` neighbours for each unit vector, padded with -1.

    Candidates are the nearest vectors plus random ones that provide long-range edges. They are selected nearest
    first, and each selection prunes the candidates that are ``alpha`` times closer to it than to the source vector.
    """
    rows = np.arange(len(unit_vectors))[:, None]
    distances = np.sqrt(np.maximum(2 - 2 * unit_vectors @ unit_vectors.T, 0))
    n_nearest = min(2 * degree, len(unit_vectors))
    nearest = np.argpartition(distances, n_nearest - 1)[:, :n_nearest]
    candidates = np.hstack(
        [
            nearest,
            np.random.default_rng(0).integers(
                len(unit_vectors), size=(len(unit_vectors), degree)
            ),
        ]
    )
    candidates = np.take_along_axis(
        candidates, np.argsort(distances[rows, candidates]), 1
    )

    candidate_distances = distances[rows, candidates]
    is_eligible = candidates != rows
    neighbours = np.full((len(unit_vectors), degree), -1)
    for slot in range(degree):
        selected = candidates[rows[:, 0], is_eligible.argmax(axis=1)]
        neighbours[:, slot] = np.where(is_eligible.any(axis=1), selected, -1)
        is_eligible &= (candidates != selected[:, None]) & (
            alpha * distances[selected[:, None], candidates] >= candidate_distances
        )
    return neighbours


class NeighbourGraph:
    """Undirected neighbour graph over unit vectors, used for approximate range search."""

    def __init__(
        self, unit_vectors: np.ndarray, sources: np.ndarray, targets: np.ndarray
    ):
        self._units = unit_vectors
        adjacency = np.eye(len(unit_vectors), dtype=bool)
        adjacency[sources, targets] = adjacency[targets, sources] = True
        edge_sources, self._neighbours = np.nonzero(adjacency)
        self._first_neighbours = np.searchsorted(
            edge_sources, np.arange(len(unit_vectors))
        )
        self._medoid = (unit_vectors @ unit_vectors.mean(axis=0)).argmax()

    def within_range(
        self, queries: NeighbourGraph, threshold: float, beam: int
    ) -> np.ndarray:
        """Return a query-by-node mask of the nodes found with cosine similarity >= ``threshold``, up to rounding.

        The search starts at the medoid, and also at the query itself if it is in this graph. It expands the ``beam``
        closest visited nodes and all nodes in range, so the frontier grows as long as it keeps finding matches.
        """
        matches = np.zeros((len(queries._units), len(self._units)), bool)
        for start in range(0, len(matches), _QUERIES_PER_BATCH):
            query_batch = queries._units[start : start + _QUERIES_PER_BATCH]
            entry_points = np.eye(len(query_batch), len(self._units), start, bool) & (
                queries is self
            )
            entry_points[:, self._medoid] = True
            matches[start : start + len(query_batch)] = self._walk(
                query_batch, entry_points, threshold - _ROUNDING_MARGIN, beam
            )
        return matches

    def _walk(
        self, queries: np.ndarray, frontier: np.ndarray, threshold: float, beam: int
    ) -> np.ndarray:
        visited = np.zeros_like(frontier)
        matches = np.zeros_like(frontier)
        beam_scores = np.full((len(queries), beam), -np.inf, np.float32)
        while frontier.any():
            visited |= frontier
            rows, nodes = np.nonzero(frontier)
            cosines = paired_dot_products(queries, rows, self._units, nodes)
            matches[rows, nodes] = cosines >= threshold

            slots = (
                np.arange(len(rows))
                - np.searchsorted(rows, np.arange(len(queries)))[rows]
            )
            new_scores = np.full((len(queries), slots.max() + 1), -np.inf, np.float32)
            new_scores[rows, slots] = np.where(cosines >= threshold, -np.inf, cosines)
            beam_scores = np.sort(np.hstack([beam_scores, new_scores]))[:, -beam:]

            frontier[rows, nodes] = cosines >= beam_scores[rows, 0]
            frontier = self._one_step_from(frontier) & ~visited
        return matches

    def _one_step_from(self, frontier: np.ndarray) -> np.ndarray:
        """Expand each query's frontier by one hop. Queries are bit-packed, so each edge processes 64 at a time."""
        by_node = np.zeros((len(self._units), _QUERIES_PER_BATCH), bool)
        by_node[:, : len(frontier)] = frontier.T
        bitsets = np.packbits(by_node, axis=1).view(np.uint64).T
        reached = [
            np.bitwise_or.reduceat(bitset[self._neighbours], self._first_neighbours)
            for bitset in bitsets
        ]
        return (
            np.unpackbits(
                np.stack(reached, axis=1).view(np.uint8), axis=1, count=len(frontier)
            )
            .view(bool)
            .T
        )
