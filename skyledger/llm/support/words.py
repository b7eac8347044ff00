"""Flat-array representation of the words in a batch of texts. Words are delimited by ASCII whitespace."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from skyledger.llm.support.arrays import list_array, offsets, concat_ranges

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Odd multipliers of the SplitMix64 generator.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


@dataclass(frozen=True)
class WordBatch:
    """Dictionary-encoded words for a batch of texts.

    For each word in order, ``codes`` holds its index in ``distinct`` and ``rows`` holds the row index of its text.
    ``counts`` holds the word count of each text.
    """

    distinct: pa.Array
    codes: np.ndarray
    rows: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> WordBatch:
        """Tokenize ``texts`` on ASCII whitespace. Null texts are treated as empty."""
        tokens = pc.ascii_split_whitespace(texts.fill_null(""))
        encoded = pc.dictionary_encode(tokens.flatten())
        codes = encoded.indices.to_numpy()
        is_nonempty = pc.binary_length(encoded.dictionary).to_numpy()[codes] > 0
        rows = pc.list_parent_indices(tokens).to_numpy()[is_nonempty]
        return cls(
            encoded.dictionary,
            codes[is_nonempty],
            rows,
            np.bincount(rows, minlength=len(texts)),
        )

    @property
    def firsts(self) -> np.ndarray:
        """The index of each text's first word."""
        return offsets(self.counts)[:-1]

    def of_texts(self, text_mask: np.ndarray) -> WordBatch:
        """Filter the batch to the texts selected by a boolean mask."""
        counts = self.counts[text_mask]
        return WordBatch(
            self.distinct,
            self.codes[text_mask[self.rows]],
            np.repeat(np.arange(len(counts)), counts),
            counts,
        )

    def count(self, selection: np.ndarray) -> np.ndarray:
        """Count the selected words in each text."""
        return np.bincount(self.rows[selection], minlength=len(self.counts))

    def total(self, metric_fn: Callable[[pa.Array], pa.Array]) -> np.ndarray:
        """Sum a per-word metric for each text. The metric is computed once per distinct word."""
        values = metric_fn(self.distinct).to_numpy(zero_copy_only=False)[self.codes]
        return np.bincount(self.rows, values, minlength=len(self.counts)).astype(
            np.int64
        )

    def joined(self, selection: np.ndarray | slice = slice(None)) -> pa.Array:
        """Join the selected words of each text with single spaces."""
        words = list_array(
            self.distinct.take(self.codes[selection]), self.count(selection)
        )
        return pc.binary_join(words, pa.scalar(" ", self.distinct.type))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        word_bytes = self.distinct.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )[self.codes]

    def window_starts(self, window_size: int) -> np.ndarray:
        """Return the start index of every window of ``window_size`` words that fits within a single text."""
        return concat_ranges(self.firsts, np.maximum(self.counts - window_size + 1, 0))


def sliding_reduce(
    values: np.ndarray,
    window_size: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window by repeatedly combining pairs of smaller windows, which may overlap."""
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        values = combine(values[:-step], values[step:])
        span = span + step
    return values


def window_hashes(word_hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return a signed 64-bit hash of each window of ``window_size`` words, including those that cross text boundaries."""
    return sliding_reduce(word_hashes, window_size, _combine_hashes).view(np.int64)


def _combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    mixed = first * _HASH_MULTIPLIER + second
    mixed ^= mixed >> np.uint64(30)
    mixed *= _MIX_MULTIPLIER
    mixed ^= mixed >> np.uint64(27)
    return mixed
