"""Logistic regression over a paragraph's word unigrams and bigrams."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skyledger.llm.licenses.comparison import BYTE_NORMALIZATION_TABLE
from skyledger.llm.licenses.templates import NO_LICENSE, UNKNOWN
from skyledger.llm.support.fitting import IndicatorMatrix, minimize
from skyledger.llm.support.words import WordBatch, window_hashes

_L2_PENALTY = 0.05


class LicenseClassifier:
    """Predicts calibrated per-paragraph probabilities for each licence family, an unknown licence and no licence."""

    def __init__(self, examples: Sequence[tuple[str, str]]):
        """Train on 80% of the ``(paragraph, class)`` pairs and calibrate on the rest with temperature scaling."""
        paragraphs, labels = zip(*examples)
        self.classes = sorted({*labels, NO_LICENSE, UNKNOWN})
        paragraphs = pa.array(paragraphs)
        one_hot = np.array(labels)[:, None] == np.array(self.classes)
        held_out = np.random.default_rng(0).random(len(labels)) < 0.2

        ngrams, counts = np.unique(
            _ngrams(paragraphs.filter(~held_out))[1], return_counts=True
        )
        self._ngrams = ngrams[counts > 1]
        self._weights = _fit_weights(
            self._features(paragraphs.filter(~held_out)), one_hot[~held_out]
        )
        logits = self._features(paragraphs.filter(held_out)) @ self._weights
        self._weights /= max(
            np.geomspace(0.5, 4, 25),
            key=lambda t: _log_softmax(logits / t)[one_hot[held_out]].sum(),
        )

    def probabilities(self, paragraphs: pa.Array) -> np.ndarray:
        """Return class probabilities with one row per paragraph and one column per entry in ``classes``."""
        return np.exp(_log_softmax(self._features(paragraphs) @ self._weights))

    def _features(self, paragraphs: pa.Array) -> IndicatorMatrix:
        """Encode each paragraph as binary features over the n-gram vocabulary. The last column is the intercept."""
        rows, ngrams = _ngrams(paragraphs)
        columns = (
            pc.index_in(pa.array(ngrams), pa.array(self._ngrams))
            .fill_null(-1)
            .to_numpy()
        )
        n_features = len(self._ngrams) + 1
        intercept_indices = np.arange(1, len(paragraphs) + 1) * n_features - 1
        flat_indices = pc.unique(
            np.append((rows * n_features + columns)[columns >= 0], intercept_indices)
        ).to_numpy()
        return IndicatorMatrix(
            flat_indices // n_features,
            flat_indices % n_features,
            len(paragraphs),
            n_features,
        )


def _fit_weights(features: IndicatorMatrix, one_hot: np.ndarray) -> np.ndarray:
    def log_loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
        log_probs = _log_softmax(features @ weights.reshape(features.n_columns, -1))
        gradient = (features.transposed() @ (np.exp(log_probs) - one_hot)).ravel()
        return (
            _L2_PENALTY / 2 * (weights @ weights) - log_probs[one_hot].sum(),
            gradient + _L2_PENALTY * weights,
        )

    return minimize(log_loss, features.n_columns * one_hot.shape[1], 1e-3).reshape(
        features.n_columns, -1
    )


def _ngrams(paragraphs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the paragraph index and hash of every unigram and bigram."""
    normalized = [
        content.translate(BYTE_NORMALIZATION_TABLE)
        for content in paragraphs.cast(pa.large_binary()).to_pylist()
    ]
    words = WordBatch.of(pa.array(normalized, pa.binary()).view(pa.string()))
    hashes = words.hashes()
    bigram_starts = words.window_starts(2)
    return np.append(words.rows, words.rows[bigram_starts]), np.append(
        hashes.view(np.int64), window_hashes(hashes, 2)[bigram_starts]
    )


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))
