"""Temperature-based mixing of corpus sources.

A source's weight is its token share raised to an exponent: 1 keeps the natural distribution and 0 makes it uniform.
The exponent is found by bisection. Each source then fills its share of the token budget with full epochs followed by
a partial epoch. Each epoch visits the source's document blocks in its own pseudorandom order.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.support.frames import pack_passthrough_columns
from skyledger.llm.support.words import WORD_PATTERN
from skyledger.operators.joins import lookup_join
from skyledger.operators.snapshots import Snapshot, snapshot, spill


@dataclass(frozen=True)
class MixTarget:
    """Target size and source distribution of a mix.

    ``token_budget`` defaults to the corpus size. The weights are flattened until they reach ``entropy`` bits, which
    defaults to the fraction ``evenness`` of the way from the natural entropy to the maximum. They are flattened less
    if a source would otherwise be repeated more than ``max_epochs`` times.
    """

    token_budget: int | None = None
    entropy: float | None = None
    evenness: float = 0.8
    max_epochs: float = 4.0


@dataclass(frozen=True)
class MixResult:
    """The chosen ``exponent``, the ``sources`` with their weights and budgets, and the mixed ``documents``."""

    exponent: float
    sources: DataFrame
    documents: DataFrame


def mix_sources(
    docs: DataFrame,
    target: MixTarget = MixTarget(),
    *,
    source: str = "source",
    key: str = "doc_id",
    tokens: Column | None = None,
    seed: int = 0,
) -> MixResult:
    """Upsample or downsample each source to fit its token budget, falling short by less than one key's tokens.

    Adds ``n_tokens`` (by default the word count of ``text``), the source's ``weight``, a zero-based ``epoch``, and a
    ``position`` from 0 to about 1. Sorting by ``position`` interleaves the sources. The text is never shuffled.

    A null source is treated as a regular source. Null or negative token counts become 0, and a source with no tokens
    gets no weight and no rows. Rows with the same key, including a null key, are kept or dropped together. Other
    columns pass through unless an output column has the same name. Empty input produces empty output.
    """
    token_count = (
        F.regexp_count("text", F.lit(WORD_PATTERN)) if tokens is None else tokens
    )
    prepared_docs = docs.select(
        pack_passthrough_columns(docs, "n_tokens", "weight", "epoch", "position"),
        # Wrap the join key in a struct to make joins null-safe.
        F.struct(F.col(source).alias("name")).alias("source"),
        F.xxhash64(F.lit(seed), key).alias("draw"),
        F.greatest(token_count.cast("long"), F.lit(0)).alias("n_tokens"),
    )
    doc_sizes = spill(prepared_docs.drop("row"))
    source_totals = spill(
        doc_sizes.rows.groupBy("source").agg(
            F.count("*").alias("n_docs"), F.sum("n_tokens").alias("total")
        )
    )

    # Collect only the distinct totals to the driver. There are fewer than sqrt(2 * corpus tokens) of them.
    size_histogram = dict(
        source_totals.rows.filter("total > 0").groupBy("total").count().collect()
    )
    exponent = choose_exponent(size_histogram, target)
    budget = _resolve_token_budget(size_histogram, target)
    normalizer = (
        math.fsum(count * total**exponent for total, count in size_histogram.items())
        or 1.0
    )
    source_weights = source_totals.rows.filter("total > 0").withColumn(
        "weight", F.pow("total", exponent) / normalizer
    )
    source_budgets = source_weights.withColumn(
        "budget", F.round(F.col("weight") * budget).cast("long")
    )

    sampling_plan = snapshot(
        source_budgets.join(
            _cuts(doc_sizes, source_totals.part(source_budgets), seed), "source"
        )
    )
    with_plan = lookup_join(
        prepared_docs, sampling_plan, ["source"], "inner", like=doc_sizes
    )
    in_partial_epoch = f"budget % total > 0 AND ({_block_sort_key_sql('budget div total', seed)}, draw) < cut"
    with_copy_counts = with_plan.withColumn(
        "n_copies", F.expr(f"INT(budget div total + IF({in_partial_epoch}, 1, 0))")
    )
    sampled_docs = with_copy_counts.filter("n_copies > 0").withColumn(
        "epoch", F.explode(F.expr("sequence(0, n_copies - 1)"))
    )
    position = F.expr(
        f"(epoch + {_block_sort_key_sql('epoch', seed)}) * total / budget AS position"
    )
    return MixResult(
        exponent,
        sampling_plan.rows.select(
            F.col("source.name").alias(source),
            "n_docs",
            F.expr("total AS n_tokens"),
            "weight",
            "budget",
        ),
        sampled_docs.select("row.*", "n_tokens", "weight", "epoch", position),
    )


def choose_exponent(size_histogram: Mapping[int, int], target: MixTarget) -> float:
    """Return the exponent for ``target``, given a mapping from each positive token total to its number of sources."""
    if not size_histogram:
        return 1.0
    totals, counts = np.array(sorted(size_histogram.items()), float).T
    budget = _resolve_token_budget(size_histogram, target)
    if budget > target.max_epochs * (totals @ counts):
        raise ValueError(
            f"{budget} tokens cannot be reached within {target.max_epochs} epochs"
        )

    def weights(exponent: float) -> np.ndarray:
        return totals**exponent / (totals**exponent @ counts)

    def entropy(exponent: float) -> float:
        return -(weights(exponent) * np.log2(weights(exponent))) @ counts

    target_entropy = (
        entropy(1) + target.evenness * (entropy(0) - entropy(1))
        if target.entropy is None
        else target.entropy
    )
    entropy_exponent = _bisect_threshold(
        lambda exponent: entropy(exponent) < target_entropy
    )
    epoch_limit_exponent = _bisect_threshold(
        lambda exponent: (budget * weights(exponent) / totals).max()
        <= target.max_epochs
    )
    return max(entropy_exponent, epoch_limit_exponent)


def _resolve_token_budget(size_histogram: Mapping[int, int], target: MixTarget) -> int:
    corpus_tokens = sum(total * count for total, count in size_histogram.items())
    return corpus_tokens if target.token_budget is None else target.token_budget


def _bisect_threshold(predicate: Callable[[float], bool]) -> float:
    """Return the point in [0, 1] where ``predicate`` becomes true, or 1 if it never does."""
    low, high = 0.0, 1.0
    while high - low > 1e-12:
        middle = (low + high) / 2
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return high


def _block_sort_key_sql(epoch_sql: str, seed: int) -> str:
    """Build SQL for the sort key, from 0 to 1, of a document's block within an epoch.

    A source has about sqrt(n_docs) blocks of about sqrt(n_docs) documents each, which limits both sorts in ``_cuts``
    to roughly that many rows per source.
    """
    block_id_sql = "pmod(draw, ceil(sqrt(n_docs)))"
    return f"shiftrightunsigned(xxhash64({seed}L, source, BIGINT({epoch_sql}), {block_id_sql}), 11) / pow(2, 53)"


def _cuts(doc_sizes: Snapshot, source_budgets: Snapshot, seed: int) -> DataFrame:
    """Return each source's cutoff: the first document in its partial epoch that exceeds the budget."""
    block_sort_key = F.expr(f"{_block_sort_key_sql('budget div total', seed)} AS turn")
    with_budgets = lookup_join(
        doc_sizes.rows, source_budgets, ["source"], "inner", like=doc_sizes
    )
    with_budgets = with_budgets.select(
        "source", block_sort_key, "draw", "n_tokens", F.expr("budget % total AS room")
    )
    cutoff_blocks = _find_first_over_budget(with_budgets, "turn")
    cutoff_block_docs = lookup_join(
        with_budgets.drop("room"), cutoff_blocks, ["source", "turn"], "inner"
    )
    return _find_first_over_budget(cutoff_block_docs, "turn", "draw").selectExpr(
        "source", "(turn, draw) AS cut"
    )


def _find_first_over_budget(df: DataFrame, *order_cols: str) -> DataFrame:
    """Return each source's first group whose running token total exceeds ``room``, with the budget left before it."""
    group_totals = df.groupBy("source", "room", *order_cols).agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    preceding_tokens = F.sum("n_tokens").over(
        Window.partitionBy("source").orderBy(*order_cols)
    ) - F.col("n_tokens")
    return (
        group_totals.withColumn("room", F.col("room") - preceding_tokens)
        .filter("room >= 0 AND room < n_tokens")
        .drop("n_tokens")
    )
