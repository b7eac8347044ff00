import random

import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm import queries
from skyledger.llm.minhash.dedup import (
    MinHashSettings,
    drop_near_duplicates,
    near_duplicate_groups,
)
from skyledger.llm.minhash.lists import build_posting_lists
from skyledger.llm.minhash.sets import JaccardPredicate, build_shingle_sets
from skyledger.llm.support.tiles import NO_HOTSPOT
from tests.llm import plain
from tests.support import assert_same_rows, make_df, get_query_plan, collect_sorted_rows


def make_numbered_words(prefix, start, end):
    return " ".join(f"{prefix}{number}" for number in range(start, end))


def test_sample_matches_brute_force(spark, sample_dir):
    expected = plain.near_duplicates(plain.read_sample_texts(sample_dir), 2)
    assert_same_rows(queries.minhash_dedup(spark, sample_dir).collect(), expected)


@pytest.mark.parametrize(
    "session, width, max_parts",
    [("spark", 2, 99), ("spark", 2, 1), ("large_cluster", 5, 4)],
)
def test_dense_clusters_chains_ties_and_edge_cases_match_brute_force(
    request, session, width, max_parts
):
    rng = random.Random(width)

    def make_noisy_text(noise_rate):
        return " ".join(
            f"x{rng.randrange(9)}" if rng.random() < noise_rate else f"w{i}"
            for i in range(120)
        )

    cluster = [make_noisy_text(rng.random() * 0.3 / width) for _ in range(150)]
    variants = [text.replace("w7 ", "y ") for text in cluster[:40]]
    templated = [
        f"{make_numbered_words('p', 0, 100)} {make_numbered_words(f'own{page % 50}_', 0, rng.randrange(6, 40))}"
        for page in range(60)
    ]
    chain = [make_numbered_words("c", 10 * step, 100 + 10 * step) for step in range(25)]
    threshold_cases = [
        make_numbered_words(prefix, 0, size + width - 1)
        for prefix, size in zip("ttuu", (100, 80, 100, 79))
    ]
    edge_cases = [
        None,
        None,
        "",
        " \n",
        "one",
        "ONE",
        "one one",
        "É",
        "é",
        "a b",
        "A\tB\n",
        "b a",
        *[cluster[0]] * 30,
    ]
    long_texts = [
        make_numbered_words("v", 0, 150_000),
        make_numbered_words("v", 9_000, 155_000),
        make_numbered_words("v", 0, 100_000),
    ]
    texts = (
        cluster
        + variants
        + templated
        + chain
        + threshold_cases
        + edge_cases
        + long_texts
    )
    docs = list(zip(rng.sample(range(-500, 500), len(texts)), texts))

    settings = MinHashSettings(
        shingle_words=width, sets_per_part=16, max_parts=max_parts
    )
    result_df = near_duplicate_groups(
        make_df(request.getfixturevalue(session), plain.DOCS_SCHEMA, docs), settings
    )
    assert_same_rows(result_df.collect(), plain.near_duplicates(docs, width))


def test_sketch_estimate_also_filters_pairs_from_oversized_posting_lists(spark):
    # Such a coarse estimate rejects many true pairs, so the result shows whether it was applied.
    settings = MinHashSettings(
        shingle_words=1, sketch_size=8, miss_rate=0.5, sets_per_part=1, max_parts=1
    )
    texts = [
        make_numbered_words(f"p{pair}_", 0, size)
        for pair in range(40)
        for size in (100, 80)
    ]
    sketches = [hashes[:8] for hashes in build_shingle_sets(pa.array(texts), 1)]
    expected = [
        (i + 1,)
        for i in range(0, 80, 2)
        if settings.link_test().estimate.holds(*sketches[i : i + 2])
    ]
    result_df = near_duplicate_groups(
        make_df(spark, plain.DOCS_SCHEMA, enumerate(texts)), settings
    )
    assert (
        collect_sorted_rows(result_df.filter("NOT kept"), "doc_id") == expected
        and 5 < len(expected) < 35
    )


def test_pages_sharing_only_a_template_are_not_candidates(spark):
    pages = [
        (page, [*range(-100, 0), *range(100 * page, 100 * page + 15 + page % 20)])
        for page in range(500)
    ]
    postings_df = build_posting_lists(
        make_df(
            spark, "node long, values array<long>", [*pages, (900, pages[7][1][:-1])]
        ),
        80,
    )
    assert collect_sorted_rows(
        postings_df.filter(postings_df.crowd == NO_HOTSPOT).select("node").distinct()
    ) == [(7,), (900,)]


def test_dedup_keeps_one_row_per_group_with_all_columns(spark):
    text = make_numbered_words("w", 0, 80)
    rows = [
        (2, text, "a"),
        (2, text, "a"),
        (3, text + " more", "b"),
        (4, None, None),
        (None, text, "c"),
        (None, text, "d"),
    ]
    deduplicated_df = drop_near_duplicates(
        make_df(spark, "doc_id long, text string, node string", rows)
    )
    assert (
        get_query_plan(deduplicated_df).count(") Exchange") == 2
    ), "once the texts, and once the keys to keep"
    assert collect_sorted_rows(deduplicated_df) == [rows[4], rows[5], rows[0], rows[3]]


@pytest.mark.parametrize("sketch_size", [None, 16])
def test_jaccard_matrix_matches_pairwise_predicate(sketch_size):
    rng = np.random.default_rng(0)
    sets = [
        np.unique(rng.integers(-20, 20, rng.integers(1, 90)))[:sketch_size]
        for _ in range(60)
    ]
    predicate = JaccardPredicate(60, sketch_size)
    assert predicate.matrix(sets[:25], sets[25:]).tolist() == [
        [predicate.holds(a, b) for b in sets[25:]] for a in sets[:25]
    ]


def test_sketch_filter_accepts_pairs_at_threshold_and_rejects_dissimilar_pairs():
    rng = np.random.default_rng(0)
    predicate = JaccardPredicate(80).on_sketches(64, 1e-6)

    def passes_filter(n_shared):
        hashes = rng.integers(2**62, size=1000)
        return predicate.holds(
            np.sort(hashes[: 500 + n_shared // 2])[:64],
            np.sort(hashes[500 - n_shared // 2 :])[:64],
        )

    assert all(passes_filter(800) for _ in range(3000))
    assert not any(passes_filter(250) for _ in range(300))
