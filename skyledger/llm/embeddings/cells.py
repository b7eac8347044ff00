"""Overlapping clustering of unit vectors, fitted on a bounded sample."""

from __future__ import annotations

import math

import numpy as np

from skyledger.llm.embeddings.vectors import normalize_vectors
from skyledger.llm.support.tiles import NO_HOTSPOT

_MAX_BRANCHES = 256
_LLOYD_STEPS = 10
_MIN_HOTSPOT_SAMPLES = 8
_HOTSPOT_TRIALS = 1024
_OVERLAP_TRIALS = 4096
_TRIALS_PER_BATCH = 256
_ROUNDING_MARGIN = 1e-4


class ResidualQuantizer:
    """Residual k-means: each level clusters the previous level's residuals, so small codebooks yield many cells.

    Also detects hotspots (``crowd``): large sets of near-identical vectors that no clustering could split.
    Hotspots and other densely linked clusters are excluded when fitting centroids. Placing many centroids in such a
    cluster would split linked pairs across cells, and recovering them would mean assigning each member to all of them.
    """

    def __init__(
        self, sample: np.ndarray, n_cells: int, crowd_share: float, threshold: float
    ):
        rng = np.random.default_rng(0)
        # By the triangle inequality, two vectors within half the threshold angle of the same centroid are linked.
        self._crowd_cosine = math.sqrt((1 + threshold) / 2) + _ROUNDING_MARGIN
        self._crowds = self._find_crowds(
            sample, max(crowd_share * len(sample), _MIN_HOTSPOT_SAMPLES), rng
        )
        self._threshold = threshold
        is_sparse = self._is_sparse(sample)
        residuals = sample[is_sparse] if is_sparse.any() else sample

        n_levels = max(math.ceil(math.log(n_cells, _MAX_BRANCHES)), 1)
        self._codebooks = []
        for _ in range(n_levels):
            self._codebooks.append(
                _fit_kmeans(residuals, math.ceil(n_cells ** (1 / n_levels)), rng)
            )
            residuals = (
                residuals
                - self._codebooks[-1][
                    _squared_distances(residuals, self._codebooks[-1]).argmin(axis=1)
                ]
            )

    def nearest(self, unit_vectors: np.ndarray, overlap: int) -> np.ndarray:
        """Return the IDs of up to ``overlap`` nearby cells for each vector, using beam search over the levels."""
        dim = self._codebooks[0].shape[1]
        residuals = np.pad(
            unit_vectors[:, :dim], [(0, 0), (0, max(dim - unit_vectors.shape[1], 0))]
        )[:, None]
        cells = np.zeros((len(unit_vectors), 1), np.int64)
        for centroids in self._codebooks:
            distances = _squared_distances(residuals, centroids).reshape(
                len(unit_vectors), -1
            )
            beam_width = min(overlap, distances.shape[1])
            parents, children = np.divmod(
                np.argpartition(distances, beam_width - 1)[:, :beam_width],
                len(centroids),
            )
            cells = np.take_along_axis(cells, parents, 1) * len(centroids) + children
            residuals = (
                np.take_along_axis(residuals, parents[..., None], 1)
                - centroids[children]
            )
        return cells

    def needed_overlap(
        self, sample: np.ndarray, cosine: float, target_recall: float, overlap: int
    ) -> int:
        """Increase ``overlap`` until a ``target_recall`` fraction of pairs with similarity ``cosine`` share a cell.

        Synthetic pairs are generated by rotating sample vectors from sparse regions towards other such vectors.
        """
        sparse_indices = np.random.default_rng(0).permutation(
            np.flatnonzero(self._is_sparse(sample))
        )
        anchors = sample[sparse_indices[:_OVERLAP_TRIALS]]
        targets = np.roll(anchors, 1, axis=0)
        orthogonal = targets - anchors * (anchors * targets).sum(axis=1, keepdims=True)
        is_nonzero = np.linalg.norm(orthogonal, axis=1) > _ROUNDING_MARGIN
        anchors = anchors[is_nonzero]
        rotated = cosine * anchors + math.sqrt(
            max(1 - cosine**2, 0)
        ) * normalize_vectors(orthogonal[is_nonzero])
        while overlap < math.prod(map(len, self._codebooks)):
            n_colocated = 0
            for start in range(0, len(anchors), _TRIALS_PER_BATCH):
                batch = slice(start, start + _TRIALS_PER_BATCH)
                anchor_cells = self.nearest(anchors[batch], overlap)
                rotated_cells = self.nearest(rotated[batch], overlap)
                n_colocated += (
                    (anchor_cells[:, :, None] == rotated_cells[:, None])
                    .any(axis=(1, 2))
                    .sum()
                )
            if n_colocated >= target_recall * len(anchors):
                break
            overlap += math.ceil(overlap / 8)
        return overlap

    def crowd(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's hotspot ID, or ``NO_HOTSPOT``. All members of a hotspot are linked to each other."""
        if not len(self._crowds) or unit_vectors.shape[1] != self._crowds.shape[1]:
            return np.full(len(unit_vectors), NO_HOTSPOT)
        in_hotspot = unit_vectors @ self._crowds.T >= self._crowd_cosine
        return np.where(in_hotspot.any(axis=1), in_hotspot.argmax(axis=1), NO_HOTSPOT)

    def _is_sparse(self, sample: np.ndarray) -> np.ndarray:
        subsample = sample[
            np.random.default_rng(0).permutation(len(sample))[:_HOTSPOT_TRIALS]
        ]
        n_links = np.count_nonzero(sample @ subsample.T >= self._threshold, axis=1)
        return (n_links < _MIN_HOTSPOT_SAMPLES) & (self.crowd(sample) == NO_HOTSPOT)

    def _find_crowds(
        self, sample: np.ndarray, min_members: float, rng: np.random.Generator
    ) -> np.ndarray:
        centroids = []
        unassigned = np.ones(len(sample), bool)
        for i in rng.permutation(len(sample))[:_HOTSPOT_TRIALS]:
            if (
                unassigned[i]
                and (
                    is_near := unassigned & (sample @ sample[i] >= self._crowd_cosine)
                ).sum()
                >= min_members
            ):
                centroid = sample[is_near].mean(axis=0)
                centroids.append(centroid / np.linalg.norm(centroid))
                unassigned &= ~is_near & (sample @ centroids[-1] < self._crowd_cosine)
        return np.array(centroids)


def _fit_kmeans(points: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    centroids = points[rng.permutation(len(points))[:k]]
    for _ in range(_LLOYD_STEPS):
        membership = (
            _squared_distances(points, centroids).argmin(axis=1)
            == np.arange(len(centroids))[:, None]
        ).astype(np.float32)
        sizes = membership.sum(axis=1, keepdims=True)
        centroids = np.where(
            sizes > 0, membership @ points / np.maximum(sizes, 1), centroids
        )
    return centroids


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (
        (points**2).sum(axis=-1, keepdims=True)
        - 2 * points @ centroids.T
        + (centroids**2).sum(axis=1)
    )
