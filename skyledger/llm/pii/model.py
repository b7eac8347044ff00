"""Gradient-boosted trees that separate PII from false positives, trained on a bounded sample and compiled to SQL."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.pii.generators import (
    FEATURE_VECTOR_SQL,
    PII_KINDS,
    LOOSE_GENERATORS,
    candidates,
)
from skyledger.llm.support.expressions import let
from skyledger.llm.support.fitting import minimize
from skyledger.llm.support.frames import bounded_sample

_LEARNING_RATE = 0.3
_LEAF_PENALTY = 1.0
_MIN_GAIN = 0.05


@dataclass(frozen=True)
class SpanModel:
    """SQL for the calibrated ``probability`` that candidate ``c`` is PII, and the decision threshold for each kind."""

    probability: str
    thresholds: dict[str, float]


def fit_span_model(
    labelled_df: DataFrame,
    *,
    max_candidates: int = 50_000,
    n_trees: int = 60,
    max_depth: int = 4,
    false_negative_cost: float = 3.0,
) -> SpanModel:
    """Fit a model on rows of ``text`` and ground-truth ``spans``, each a struct of ``kind``, ``start`` and ``end``.

    At most ``max_candidates`` candidates are sampled. Those from two thirds of the texts train the trees. The rest are
    held out to calibrate scores and choose thresholds, counting each false negative as ``false_negative_cost`` false
    positives.
    """
    candidates_df = labelled_df.selectExpr(
        "text", "spans", f"explode({candidates(LOOSE_GENERATORS)}) AS c"
    )
    sample_df = bounded_sample(
        candidates_df, max_candidates, F.xxhash64("text", "c.start")
    ).selectExpr(
        "c.kind",
        FEATURE_VECTOR_SQL,
        "exists(spans, span -> span.kind = c.kind AND span.start = c.start AND span.end = c.end) IS TRUE",
        "pmod(xxhash64(text), 3) = 0",
    )
    rows = sorted(map(tuple, sample_df.collect()))
    if len({row[2:] for row in rows}) < 4:
        raise ValueError("The labelled texts hold too few true and false candidates")
    kinds, features, labels, holdout_mask = map(np.array, zip(*rows))

    trees, margins = _fit_boosted_trees(
        features, labels, ~holdout_mask, n_trees, max_depth
    )
    slope, intercept = _fit_platt_scaling(margins[holdout_mask], labels[holdout_mask])
    probabilities = _sigmoid(slope * margins + intercept)
    holdout_by_kind = {kind: holdout_mask & (kinds == kind) for kind in PII_KINDS}
    margin_sql = f"aggregate(array({', '.join(trees)}), 0D, (sum, leaf) -> sum + leaf)"
    return SpanModel(
        let(
            f"1 / (1 + exp(-({slope:.6f}D * {margin_sql} + {intercept:.6f}D)))",
            f=FEATURE_VECTOR_SQL,
        ),
        {
            kind: _threshold(probabilities[mask], labels[mask], false_negative_cost)
            for kind, mask in holdout_by_kind.items()
        },
    )


def _fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    train_mask: np.ndarray,
    n_trees: int,
    max_depth: int,
) -> tuple[list[str], np.ndarray]:
    """Run Newton boosting on logistic loss. Return each tree as SQL over feature array ``f``, and each row's margin."""
    splits = [
        (feature_index, threshold)
        for feature_index, values in enumerate(features[train_mask].T)
        for threshold in _candidate_splits(values)
    ]
    left_masks = np.array(
        [
            features[:, feature_index] <= threshold
            for feature_index, threshold in splits
        ],
        np.float32,
    ).T
    margins = np.zeros(len(labels))

    def score_node(grad_hess_sums: np.ndarray) -> np.ndarray:
        return grad_hess_sums[0] ** 2 / (grad_hess_sums[1] + _LEAF_PENALTY)

    def build_tree(
        row_indices: np.ndarray, grad_hess: np.ndarray, remaining_depth: int
    ) -> str:
        node_sums = grad_hess[:, row_indices].sum(axis=1)
        if remaining_depth:
            left_sums = grad_hess[:, row_indices] @ left_masks[row_indices]
            gains = (
                score_node(left_sums)
                + score_node(node_sums[:, None] - left_sums)
                - score_node(node_sums)
            )
            if gains.max() > _MIN_GAIN:
                (feature_index, threshold), is_left = (
                    splits[gains.argmax()],
                    left_masks[row_indices, gains.argmax()] > 0,
                )
                branches = [
                    build_tree(row_indices[mask], grad_hess, remaining_depth - 1)
                    for mask in (is_left, ~is_left)
                ]
                return f"IF(f[{feature_index}] <= {threshold}D, {', '.join(branches)})"
        leaf_value = round(
            _LEARNING_RATE * float(node_sums[0] / (node_sums[1] + _LEAF_PENALTY)), 5
        )
        margins[row_indices] += leaf_value
        return f"{leaf_value}D"

    trees = []
    for _ in range(n_trees):
        probabilities = _sigmoid(margins)
        grad_hess = (
            np.array(
                [labels - probabilities, probabilities * (1 - probabilities)],
                np.float32,
            )
            * train_mask
        )
        trees.append(build_tree(np.arange(len(labels)), grad_hess, max_depth))
    return trees, margins


def _candidate_splits(values: np.ndarray) -> list[float]:
    quantiles = np.unique(np.quantile(values, np.linspace(0, 1, 33), method="nearest"))
    return ((quantiles[1:] + quantiles[:-1]) / 2).tolist()


def _fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit Platt scaling, using smoothed targets to keep the coefficients finite when the classes are separable."""
    targets = np.where(
        labels, (labels.sum() + 1) / (labels.sum() + 2), 1 / ((~labels).sum() + 2)
    )
    inputs = np.array([margins, np.ones_like(margins)])

    def log_loss(coefficients: np.ndarray) -> tuple[float, np.ndarray]:
        logits = coefficients @ inputs
        return (np.logaddexp(0, logits) - targets * logits).sum(), inputs @ (
            _sigmoid(logits) - targets
        )

    return minimize(log_loss, 2, 1e-8)


def _threshold(
    probabilities: np.ndarray, labels: np.ndarray, false_negative_cost: float
) -> float:
    """Return the lowest-cost threshold, breaking ties by distance from the optimum under perfect calibration."""

    def cost(threshold: float) -> tuple[float, float]:
        weighted_errors = (
            false_negative_cost * (probabilities[labels] < threshold).sum()
            + (probabilities[~labels] >= threshold).sum()
        )
        return weighted_errors, abs(threshold - 1 / (1 + false_negative_cost))

    return min((step / 20 for step in range(1, 20)), key=cost)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
