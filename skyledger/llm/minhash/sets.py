"""Shingle sets as sorted arrays of 64-bit hashes, and Jaccard similarity predicates over them."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skyledger.llm.support.words import WordBatch, window_hashes

_VALUES_PER_MATMUL = 4096


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the distinct word shingles of each ASCII-lowercased text. Texts below ``shingle_size`` words yield one."""
    words = WordBatch.of(pc.ascii_lower(texts))
    word_hashes = words.hashes()
    shingles = window_hashes(word_hashes, shingle_size)
    shingle_sets = []
    for start, n_words in zip(words.firsts.tolist(), words.counts.tolist()):
        if n_words < shingle_size:
            shingle_sets.append(
                window_hashes(word_hashes[start : start + n_words], n_words) + n_words
            )
        else:
            sorted_shingles = np.sort(
                shingles[start : start + n_words - shingle_size + 1]
            )
            shingle_sets.append(
                sorted_shingles[
                    np.append(True, sorted_shingles[1:] != sorted_shingles[:-1])
                ]
            )
    return shingle_sets


@dataclass(frozen=True)
class JaccardPredicate:
    """Checks that the Jaccard similarity of two sets, as a percentage, is at least ``percent``.

    If ``sketch_size`` is given, sets of that size are treated as bottom-k sketches of larger sets. Both sketches are
    complete up to the smaller of their maximum values. That range is a sketch of the union and is used for the check.
    """

    percent: int
    sketch_size: int | None = None

    def on_sketches(
        self, sketch_size: int, false_negative_rate: float
    ) -> JaccardPredicate:
        """Return the strictest sketch predicate that stays within ``false_negative_rate`` for pairs at the threshold."""
        similarity = self.percent / 100
        binomial_pmf = (
            math.comb(sketch_size, n)
            * similarity**n
            * (1 - similarity) ** (sketch_size - n)
            for n in range(sketch_size)
        )
        min_overlap = sum(
            cdf <= false_negative_rate for cdf in accumulate(binomial_pmf)
        )
        return JaccardPredicate(max(100 * min_overlap // sketch_size, 1), sketch_size)

    def holds(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Evaluate the predicate for two non-empty sets."""
        merged = np.sort(np.concatenate([left, right]))
        intersection_size = np.count_nonzero(merged[1:] == merged[:-1])
        total_size = np.searchsorted(
            merged, min(self._known_up_to(left), self._known_up_to(right)), "right"
        )
        return bool(self._suffices(intersection_size, total_size))

    def matrix(
        self, left_sets: list[np.ndarray], right_sets: list[np.ndarray]
    ) -> np.ndarray:
        """Evaluate the predicate for every pair from ``left_sets`` and ``right_sets``."""
        return self._suffices(
            _intersection_sizes(left_sets, right_sets),
            self._counted(left_sets, right_sets)
            + self._counted(right_sets, left_sets).T,
        )

    def _suffices(
        self, intersection_size: np.ndarray, total_size: np.ndarray
    ) -> np.ndarray:
        return 100 * intersection_size >= self.percent * (
            total_size - intersection_size
        )

    def _known_up_to(self, values: np.ndarray) -> int:
        return values[-1] if len(values) == self.sketch_size else 2**63 - 1

    def _counted(
        self, sets: list[np.ndarray], other_sets: list[np.ndarray]
    ) -> np.ndarray:
        upper_bounds = np.array(
            [self._known_up_to(other) for other in other_sets], np.int64
        )
        return np.array(
            [np.searchsorted(values, upper_bounds, "right") for values in sets]
        )


@dataclass(frozen=True)
class PrefilteredPredicate:
    """Prefilters pairs with ``estimate`` on their sketches, then verifies them with ``exact`` on the full sets."""

    estimate: JaccardPredicate
    exact: JaccardPredicate

    def holds(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Evaluate the predicate for two non-empty sets."""
        return self.estimate.holds(*self._sketches([left, right])) and self.exact.holds(
            left, right
        )

    def matrix(
        self, left_sets: list[np.ndarray], right_sets: list[np.ndarray]
    ) -> np.ndarray:
        """Evaluate the predicate for every pair from ``left_sets`` and ``right_sets``."""
        candidate_mask = self.estimate.matrix(
            self._sketches(left_sets), self._sketches(right_sets)
        )
        return (
            candidate_mask & self.exact.matrix(left_sets, right_sets)
            if candidate_mask.any()
            else candidate_mask
        )

    def _sketches(self, sets: list[np.ndarray]) -> list[np.ndarray]:
        return [values[: self.estimate.sketch_size] for values in sets]


def _intersection_sizes(
    left_sets: list[np.ndarray], right_sets: list[np.ndarray]
) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying incidence matrices of the values found in multiple sets."""
    sets = left_sets if left_sets is right_sets else left_sets + right_sets
    values = np.concatenate(sets)
    sort_order = np.argsort(values)
    set_indices = np.repeat(np.arange(len(sets)), [len(members) for members in sets])[
        sort_order
    ]
    is_first = np.append(True, np.diff(values[sort_order]) != 0)
    is_shared = ~(is_first & np.append(is_first[1:], True))
    set_indices = set_indices[is_shared]
    column_indices = np.cumsum(is_first[is_shared]) - 1

    overlaps = np.zeros((len(left_sets), len(right_sets)), np.int64)
    n_columns = np.count_nonzero(is_first[is_shared])
    for offset in range(0, n_columns, _VALUES_PER_MATMUL):
        start, end = np.searchsorted(
            column_indices, [offset, offset + _VALUES_PER_MATMUL]
        )
        incidence = np.zeros(
            (len(sets), min(_VALUES_PER_MATMUL, n_columns - offset)), np.float32
        )
        incidence[set_indices[start:end], column_indices[start:end] - offset] = 1
        overlaps += (
            incidence[: len(left_sets)] @ incidence[-len(right_sets) :].T
        ).astype(np.int64)
    return overlaps
