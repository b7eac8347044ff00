"""A linear-chain conditional random field (CRF) with binary labels."""

from __future__ import annotations

from collections.abc import Hashable, Sequence
from dataclasses import dataclass

import numpy as np

from skyledger.llm.support.arrays import offsets
from skyledger.llm.support.fitting import IndicatorMatrix, minimize

FeatureSequence = Sequence[Sequence[Hashable]]


@dataclass(frozen=True)
class LinearChainCRF:
    """Binary CRF with feature ``weights`` for the positive label and ``transitions`` scores indexed by [from][to]."""

    weights: dict[Hashable, float]
    transitions: list[list[float]]

    def decode(self, sequence: FeatureSequence) -> list[bool]:
        """Return the most probable labels using Viterbi decoding. Ties resolve to False, backtracking from the end."""
        (neg_to_neg, neg_to_pos), (pos_to_neg, pos_to_pos) = self.transitions
        neg_score, pos_score, backpointers = 0.0, 0.0, []
        for index, features in enumerate(sequence):
            if index:
                backpointers.append(
                    (
                        pos_score + pos_to_neg > neg_score + neg_to_neg,
                        pos_score + pos_to_pos > neg_score + neg_to_pos,
                    )
                )
                neg_score, pos_score = max(
                    neg_score + neg_to_neg, pos_score + pos_to_neg
                ), max(neg_score + neg_to_pos, pos_score + pos_to_pos)
            pos_score += sum(self.weights.get(name, 0.0) for name in features)
        labels = [pos_score > neg_score] if sequence else []
        for best_previous in reversed(backpointers):
            labels.append(best_previous[labels[-1]])
        return labels[::-1]


def fit_crf(
    examples: Sequence[tuple[FeatureSequence, Sequence[bool]]], l2_penalty: float = 1.5
) -> LinearChainCRF:
    """Fit a CRF by maximizing the L2-regularized conditional log-likelihood.

    The forward-backward passes are vectorized across all sequences.
    """
    examples = [(sequence, labels) for sequence, labels in examples if sequence]
    if not examples:
        raise ValueError("There is nothing to learn from")
    items = [features for sequence, _ in examples for features in sequence]
    feature_ids = {
        name: index
        for index, name in enumerate(
            dict.fromkeys(name for item in items for name in item)
        )
    }
    rows = np.repeat(np.arange(len(items)), [len(item) for item in items])
    features = IndicatorMatrix(
        rows,
        np.array([feature_ids[name] for item in items for name in item]),
        len(items),
        len(feature_ids),
    )
    targets = np.array([label for _, labels in examples for label in labels], int)

    lengths = np.array([len(sequence) for sequence, _ in examples])
    start_indices = offsets(lengths)[:-1]
    indices_by_step = [
        start_indices[lengths > step] + step for step in range(1, lengths.max())
    ]
    non_start_indices = np.setdiff1d(np.arange(len(items)), start_indices)
    observed_transitions = np.bincount(
        2 * targets[non_start_indices - 1] + targets[non_start_indices], minlength=4
    )

    def compute_loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        transitions = weights[:4].reshape(2, 2)
        emissions = (features @ weights[4:])[:, None] * [0, 1]
        forward = emissions.copy()
        backward = np.zeros_like(emissions)
        for indices in indices_by_step:
            forward[indices] += np.logaddexp.reduce(
                forward[indices - 1, :, None] + transitions, axis=1
            )
        for indices in reversed(indices_by_step):
            backward[indices - 1] = np.logaddexp.reduce(
                transitions + (emissions[indices] + backward[indices])[:, None], axis=2
            )
        log_partition = np.logaddexp.reduce(forward + backward, axis=1)
        marginals = np.exp(forward[:, 1] + backward[:, 1] - log_partition)
        suffix_scores = (emissions + backward - log_partition[:, None])[
            non_start_indices, None
        ]
        expected_transitions = (
            np.exp(
                forward[non_start_indices - 1, :, None] + transitions + suffix_scores
            )
            .sum(axis=0)
            .ravel()
        )
        loss = (
            log_partition[start_indices].sum()
            - emissions[:, 1] @ targets
            - observed_transitions @ weights[:4]
        )
        gradient = np.append(
            expected_transitions - observed_transitions,
            features.transposed() @ (marginals - targets),
        )
        return (
            loss + l2_penalty / 2 * (weights @ weights),
            gradient + l2_penalty * weights,
        )

    fitted_weights = minimize(compute_loss_and_gradient, 4 + len(feature_ids))
    return LinearChainCRF(
        dict(zip(feature_ids, fitted_weights[4:].tolist())),
        fitted_weights[:4].reshape(2, 2).tolist(),
    )
