"""Heuristic quality filters, applied as a cascade that short-circuits at the first rule a document fails.

Each rule's cost and selectivity are profiled on a sample, and the rules run in descending order of rejections per
second. The order affects the runtime and the reported rejection reason, never whether a document is kept.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.support.arrays import split_batches, make_text_udf
from skyledger.llm.support.frames import pack_passthrough_columns
from skyledger.llm.support.words import WordBatch


@dataclass(frozen=True)
class QualitySignals:
    """Lazily computed, cached ``SIGNALS`` counts for a batch of texts."""

    texts: pa.Array
    words: WordBatch
    known: dict[str, np.ndarray] = field(default_factory=dict)

    def __getitem__(self, name: str) -> np.ndarray:
        if name not in self.known:
            self.known[name] = SIGNALS[name](self)
        return self.known[name]

    def of_texts(self, mask: np.ndarray) -> QualitySignals:
        """Filter the texts and their cached signals by a boolean mask."""
        cached = {name: counts[mask] for name, counts in self.known.items()}
        return QualitySignals(
            self.texts.filter(mask), self.words.of_texts(mask), cached
        )


@dataclass(frozen=True)
class QualityRule:
    """A named predicate that returns a mask of the texts to reject in a batch."""

    name: str
    rejects: Callable[[QualitySignals], np.ndarray]


def _count_duplicate_lines(batch: QualitySignals) -> np.ndarray:
    """Count the non-blank lines that duplicate an earlier line of the same text."""
    lines = pc.split_pattern(batch.texts.fill_null(""), "\n")
    encoded = pc.dictionary_encode(lines.flatten())
    rows = pc.list_parent_indices(lines).to_numpy()
    codes = encoded.indices.to_numpy()
    is_duplicate = (
        pc.binary_length(pc.ascii_trim_whitespace(encoded.dictionary)).to_numpy()[codes]
        > 0
    )
    is_duplicate[
        np.unique(rows * len(encoded.dictionary) + codes, return_index=True)[1]
    ] = False
    return np.bincount(rows[is_duplicate], minlength=len(lines))


def _count_repeated_words(batch: QualitySignals, width: int = 3) -> np.ndarray:
    """Count the words covered by n-grams that repeat within a text. Uses exact n-gram ids, not hashes."""
    words = batch.words
    starts = words.window_starts(width)
    ngram_ids = words.rows[starts]
    for shift in range(width):
        extended_ids = (
            ngram_ids.astype(np.int64) * len(words.distinct)
            + words.codes[starts + shift]
        )
        ngram_ids = pc.dictionary_encode(pa.array(extended_ids)).indices.to_numpy()
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    covered = np.zeros(len(words.codes), bool)
    covered[starts[:, None] + np.arange(width)] = True
    return words.count(covered)


SIGNALS: dict[str, Callable[[QualitySignals], np.ndarray]] = {
    "n_words": lambda batch: batch.words.counts,
    "word_chars": lambda batch: batch.words.total(pc.utf8_length),
    "n_symbols": lambda batch: batch.words.total(
        lambda words: pc.count_substring_regex(words, "[#*$%&|<>]")
    ),
    "n_letter_words": lambda batch: batch.words.total(
        lambda words: pc.match_substring_regex(words, r"\pL")
    ),
    "n_upper_words": lambda batch: batch.words.total(pc.utf8_is_upper),
    "n_lines": lambda batch: pc.count_substring(batch.texts.fill_null(""), "\n")
    .to_numpy()
    .astype(np.int64)
    + 1,
    "n_dup_lines": _count_duplicate_lines,
    "n_repeat_words": _count_repeated_words,
}

BASE_RULES = (
    QualityRule("too_short", lambda counts: counts["n_words"] < 50),
    QualityRule(
        "repeated_phrases",
        lambda counts: 100 * counts["n_repeat_words"] > 50 * counts["n_words"],
    ),
)
RULES = (
    *BASE_RULES,
    QualityRule(
        "repeated_lines",
        lambda counts: 100 * counts["n_dup_lines"] > 50 * counts["n_lines"],
    ),
    QualityRule(
        "many_symbols",
        lambda counts: 100 * counts["n_symbols"] > 10 * counts["n_words"],
    ),
    QualityRule(
        "few_letters",
        lambda counts: 100 * counts["n_letter_words"] < 60 * counts["n_words"],
    ),
    QualityRule(
        "shouting",
        lambda counts: 100 * counts["n_upper_words"] > 60 * counts["n_words"],
    ),
    QualityRule(
        "short_words", lambda counts: counts["word_chars"] < 2 * counts["n_words"]
    ),
    QualityRule(
        "long_words", lambda counts: counts["word_chars"] > 15 * counts["n_words"]
    ),
)


def order_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    *,
    text: str = "text",
    sample_size: int = 5_000,
) -> list[QualityRule]:
    """Profile the rules on about ``sample_size`` documents and order them by descending rejections per second."""
    cost_cols = [f"seconds_{i}" for i in range(len(rules))]

    def profile_rules(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = WordBatch.of(batch["text"])
            failure_masks = np.zeros(len(batch), np.int64)
            timings = []
            for i, rule in enumerate(rules):
                start = time.process_time()
                failure_masks[rule.rejects(QualitySignals(batch["text"], words))] |= (
                    1 << i
                )
                timings.append(
                    np.full(len(batch), (time.process_time() - start) / len(batch))
                )
            yield pa.record_batch([failure_masks, *timings], ["failed", *cost_cols])

    if len(rules) > 63:
        raise ValueError("A cascade holds at most 63 rules")
    fraction = min(1.0, sample_size / max(docs.count(), 1))
    sample = (
        docs.select(text)
        .sample(fraction, seed=1)
        .select(F.make_valid_utf8(text).alias("text"))
    )
    profile = sample.mapInArrow(
        profile_rules,
        ", ".join(["failed long", *(f"{name} double" for name in cost_cols)]),
    )
    stats = (
        profile.groupBy("failed").agg(F.count("*"), *map(F.sum, cost_cols)).collect()
    )
    seconds = [sum(row[2 + i] for row in stats) for i in range(len(rules))]
    return [rules[i] for i in greedy_order({row[0]: row[1] for row in stats}, seconds)]


def greedy_order(
    counts_by_mask: Mapping[int, int], seconds: Sequence[float]
) -> list[int]:
    """Greedily order rule indices by rejections per second among the documents that pass all earlier rules.

    ``counts_by_mask`` maps each bitmask of failed rules to its sampled document count. Ties go to the cheaper rule.
    """

    def score_rule(index: int) -> tuple[float, float]:
        n_rejected = sum(
            count for mask, count in counts_by_mask.items() if mask >> index & 1
        )
        return n_rejected / max(seconds[index], 1e-9), -seconds[index]

    order = []
    while len(order) < len(seconds):
        order.append(
            max(
                (index for index in range(len(seconds)) if index not in order),
                key=score_rule,
            )
        )
        counts_by_mask = {
            mask: count
            for mask, count in counts_by_mask.items()
            if not mask >> order[-1] & 1
        }
    return order


def judge_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    *,
    text: str = "text",
    report: Sequence[str] = (),
) -> DataFrame:
    """Apply the rules and add ``kept``, ``rejected_by`` (the first failed rule) and the signals named in ``report``.

    Reported signals are computed for all documents, other signals only for those that reach a rule needing them. Rows,
    including duplicates, are evaluated independently without a shuffle, and texts are not truncated. Null text is
    treated as empty and is therefore too short. Invalid UTF-8 bytes count as U+FFFD. Input columns pass through unless
    an output column has the same name. Empty input produces empty output.
    """
    cascade = order_rules(docs, rules, text=text)
    rule_names = [rule.name for rule in cascade]

    def evaluate_rules(texts: pa.Array) -> pa.Array:
        batch = QualitySignals(texts, WordBatch.of(texts))
        reported = [batch[name] for name in report]
        passing = np.arange(len(texts))
        first_failed_rule = np.full(len(texts), len(cascade))
        for i, rule in enumerate(cascade):
            if len(passing) and (rejected := rule.rejects(batch)).any():
                first_failed_rule[passing[rejected]] = i
                passing, batch = passing[~rejected], batch.of_texts(~rejected)
        reasons = pa.array([*rule_names, None], pa.string()).take(first_failed_rule)
        return pa.StructArray.from_arrays(
            [*reported, reasons, reasons.is_null()], [*report, "rejected_by", "kept"]
        )

    quality_udf = make_text_udf(
        evaluate_rules,
        ", ".join(
            [*(f"{name} long" for name in report), "rejected_by string, kept boolean"]
        ),
    )
    result_col = quality_udf(F.make_valid_utf8(text)).alias("verdict")
    evaluated = docs.select(
        pack_passthrough_columns(docs, *report, "rejected_by", "kept"), result_col
    )
    return evaluated.select("row.*", "verdict.*")
