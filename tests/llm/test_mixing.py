import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.llm import queries
from skyledger.llm.mixing import MixTarget, choose_exponent, mix_sources
from tests.llm import plain
from tests.support import make_df, get_query_plan, collect_sorted_rows

SCHEMA = "doc_id long, source string, n_tokens long"


def make_skewed_rows():
    rng = random.Random(0)
    sources = ["web"] * 3000 + ["books"] * 400 + [None] * 100
    edge_cases = [(9000, "empty", 0), (9001, "empty", None), (9002, "web", -5)]
    return [
        (doc_id, source, rng.randint(1, 20)) for doc_id, source in enumerate(sources)
    ] + edge_cases


def weights(totals, exponent):
    return [
        total**exponent / sum(other**exponent for other in totals) for total in totals
    ]


def test_bisection_reaches_target_entropy_unless_capped_by_max_epochs():
    totals = [9000, 450, 450, 100]
    uncapped = weights(
        totals, choose_exponent(Counter(totals), MixTarget(entropy=1.8, max_epochs=99))
    )
    assert -sum(weight * math.log2(weight) for weight in uncapped) == pytest.approx(1.8)
    capped = weights(
        totals, choose_exponent(Counter(totals), MixTarget(entropy=1.8, max_epochs=3))
    )
    assert capped[-1] * sum(totals) / totals[-1] == pytest.approx(3)


def test_out_of_range_targets_are_clamped_or_rejected():
    assert choose_exponent({900: 1, 100: 1}, MixTarget(entropy=0.1)) == 1
    assert choose_exponent(
        {900: 1, 100: 1}, MixTarget(entropy=5, max_epochs=99)
    ) == pytest.approx(0, abs=1e-9)
    with pytest.raises(ValueError, match="cannot be reached"):
        choose_exponent({100: 1}, MixTarget(token_budget=401))


def test_source_budgets_are_filled_evenly_and_identically_across_clusters(
    spark, large_cluster
):
    target = MixTarget(token_budget=30_000)
    mix, large_cluster_mix = (
        mix_sources(
            make_df(s, SCHEMA, make_skewed_rows()), target, tokens=F.col("n_tokens")
        )
        for s in (spark, large_cluster)
    )
    samples = mix.documents.collect()
    sources = mix.sources.collect()
    assert collect_sorted_rows(large_cluster_mix.documents) == collect_sorted_rows(
        mix.documents
    )

    assert {source.source for source in sources} == {"web", "books", None}
    assert [source.weight for source in sources] == pytest.approx(
        weights([s.n_tokens for s in sources], mix.exponent)
    )
    for source in sources:
        source_samples = [row for row in samples if row.source == source.source]
        assert source.budget == round(30_000 * source.weight) <= 4 * source.n_tokens
        assert 0 <= source.budget - sum(row.n_tokens for row in source_samples) < 20
        full_epochs = source.budget // source.n_tokens
        assert set(Counter(row.doc_id for row in source_samples).values()) <= {
            full_epochs,
            full_epochs + 1,
        }
        assert (
            0.25
            < sum(row.n_tokens for row in source_samples if row.position < 0.5)
            / source.budget
            < 0.75
        )
    assert len({(row.doc_id, row.epoch) for row in samples}) == len(samples)


def test_natural_mix_keeps_each_row_once_including_edge_cases(spark):
    rows = [
        (1, "a", "x y"),
        (1, "a", "x y"),
        (2, "a", None),
        (3, "a", ""),
        (None, None, "z " * 100_000),
    ]
    mix = mix_sources(
        make_df(spark, "doc_id long, source string, text string", rows),
        MixTarget(entropy=0),
    )
    assert collect_sorted_rows(mix.documents, "doc_id", "n_tokens") == [
        (None, 100_000),
        (1, 2),
        (1, 2),
        (2, 0),
        (3, 0),
    ]


def test_different_seeds_sample_different_documents(spark):
    docs_df = make_df(spark, SCHEMA, make_skewed_rows())
    target = MixTarget(token_budget=5_000)
    first_df, second_df = (
        mix_sources(docs_df, target, tokens=F.col("n_tokens"), seed=seed).documents
        for seed in (1, 2)
    )
    assert collect_sorted_rows(first_df, "doc_id") != collect_sorted_rows(
        second_df, "doc_id"
    )


def test_source_mix_does_not_shuffle_texts(spark, sample_dir):
    assert ") Exchange" not in get_query_plan(queries.source_mix(spark, sample_dir))


def test_source_mix_matches_reference(spark, sample_dir):
    docs_df = queries.read_table(spark, sample_dir, "documents").selectExpr(
        "*",
        "xxhash64(0, doc_id) AS draw",
        "ceil(sqrt(count(*) OVER (PARTITION BY source))) AS n_blocks",
    )
    block_hash = "xxhash64(0L, struct(source), BIGINT(epoch), pmod(draw, n_blocks))"
    rows_by_source = {}
    for row in docs_df.selectExpr(
        "*", f"transform(sequence(0, 4), epoch -> {block_hash}) AS turns"
    ).collect():
        rows_by_source.setdefault(row.source, []).append(
            (row, len(plain.words(row.text)))
        )
    totals = np.array(
        [sum(n_words for _, n_words in rows) for rows in rows_by_source.values()], float
    )

    def compute_weights(exponent):
        return totals**exponent / (totals**exponent).sum()

    actual = queries.source_mix(spark, sample_dir).collect()
    expected = []
    natural, uniform, chosen = (
        -compute_weights(power) @ np.log2(compute_weights(power))
        for power in (1, 0, actual[0].exponent)
    )
    assert chosen == pytest.approx(natural + 0.8 * (uniform - natural), abs=1e-9)
    for rows, weight in zip(
        rows_by_source.values(), compute_weights(actual[0].exponent)
    ):
        remaining_budget = round(weight * totals.sum())
        candidates = [
            (epoch, row.turns[epoch] % 2**64, row.draw, row.doc_id, n)
            for epoch in range(5)
            for row, n in rows
        ]
        for epoch, *_, doc_id, n_words in sorted(candidates):
            remaining_budget -= n_words
            expected += [(doc_id, epoch, n_words)] * (remaining_budget >= 0)
    assert sorted((row.doc_id, row.epoch, row.n_tokens) for row in actual) == sorted(
        expected
    )
