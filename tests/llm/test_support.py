import random
from itertools import accumulate, combinations, pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skyledger.llm.support.arrays import iter_slices
from skyledger.llm.support.components import (
    LINK_SCHEMA,
    connected_components,
    local_components,
)
from skyledger.llm.support.expressions import prefix_scan, prefix_max
from skyledger.llm.support.fitting import minimize
from skyledger.llm.support.frames import stored
from skyledger.llm.support.tiles import NO_HOTSPOT, for_each_tile, split_into_parts
from skyledger.llm.support.words import WordBatch, window_hashes
from skyledger.scratch import get_shared_dir
from tests.llm import plain
from tests.support import make_df, collect_sorted_rows


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("ab \t\n\v\f\r\x1c\xa0é😀", max_size=30)),
    st.integers(1, 6),
)
def test_window_hashes_match_iff_words_match(texts, width):
    words = WordBatch.of(pa.array(texts, pa.string()))
    assert words.joined().to_pylist() == [" ".join(plain.words(text)) for text in texts]
    windows = [
        window for text in texts for window in plain.windows(plain.words(text), width)
    ]
    hashes = window_hashes(words.hashes(), width)[words.window_starts(width)].tolist()
    assert (
        len(set(windows))
        == len(set(hashes))
        == len(set(zip(windows, hashes, strict=True)))
    )


def test_slices_cover_all_rows_without_splitting_texts():
    assert list(iter_slices(pa.array(["ab", None, "c" * 50, "d", "e"]), 10)) == [
        slice(0, 3),
        slice(3, 5),
    ]


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29)), max_size=40))
def test_local_components_match_reference(edges):
    roots = local_components(30, *np.array(edges, int).reshape(-1, 2).T)
    assert dict(enumerate(roots)) == plain.find_connected_components(range(30), edges)


def test_finds_components_spanning_multiple_tasks(spark):
    edges = [
        *pairwise(range(-5, 120)),
        *((500, leaf) for leaf in range(400, 480)),
        (900, 900),
        (700, 701),
    ]
    random.Random(1).shuffle(edges)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "20")
    components_df = connected_components(
        make_df(session, LINK_SCHEMA, edges), links_per_task=20
    )
    nodes = {node for edge in edges for node in edge}
    assert dict(collect_sorted_rows(components_df)) | {
        900: 900
    } == plain.find_connected_components(nodes, edges)


def test_tiles_are_bounded_and_cover_each_pair_once_except_within_hotspots(spark):
    members = [
        (node % 2, node, NO_HOTSPOT if node < 30 else node % 3) for node in range(120)
    ] + [(7, 500, NO_HOTSPOT)]

    def generate_pairs(left, right):
        node_ids = left["node"].to_pylist(), right["node"].to_pylist()
        pairs = [
            sorted([a, b])
            for a in node_ids[0]
            for b in node_ids[1]
            if left is not right or a < b
        ]
        return pa.record_batch(
            {
                "pairs": pa.array([pairs], pa.list_(pa.list_(pa.int64()))),
                "size": [len(left)],
            }
        )

    parts = split_into_parts(
        make_df(spark, "group int, node long, crowd int", members), F.lit(1), 5
    )
    tiles = for_each_tile(
        parts, generate_pairs, "pairs array<array<long>>, size long"
    ).collect()
    expected = [
        [a[1], b[1]]
        for a, b in combinations(members, 2)
        if a[0] == b[0] and (a[2] != b[2] or a[2] == NO_HOTSPOT)
    ]
    assert sorted(pair for tile in tiles for pair in tile.pairs) == expected
    assert max(tile.size for tile in tiles) <= 10


def test_prefix_scans_compute_cumulative_sum_and_max(spark):
    arrays = [
        [random.Random(size + i).randrange(-9, 9) for i in range(size)]
        for size in (0, 1, 2, 7, 8, 9, 64, 100)
    ]
    result_df = make_df(spark, "xs array<int>", [(xs,) for xs in arrays]).selectExpr(
        "xs", prefix_scan("xs"), prefix_max("xs")
    )
    for values, sums, maxima in result_df.collect():
        assert (sums, maxima) == (
            list(accumulate(values)),
            list(accumulate(values, max)),
        )


def test_intermediate_results_are_materialized_in_shared_dir(spark):
    assert all(
        get_shared_dir(spark) in path for path in stored(spark.range(5)).inputFiles()
    )


def test_optimizer_converges_on_ill_conditioned_quadratic():
    scales = np.array([1.0, 100.0, 0.1])
    optimum = np.array([3.0, -2.0, 5.0])
    solution = minimize(
        lambda point: (
            1 + scales @ (point - optimum) ** 2,
            2 * scales * (point - optimum),
        ),
        3,
        1e-12,
    )
    assert np.allclose(solution, optimum, atol=1e-3)
