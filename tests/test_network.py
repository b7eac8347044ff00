from collections import Counter
from datetime import datetime
from itertools import combinations, pairwise

import numpy as np
import pytest

from skyledger.plans.network import paths
from skyledger.plans.network.components import find_carrier_components
from skyledger.plans.network.importance import pagerank
from skyledger.plans.network.markets import find_markets
from skyledger.sources.datasets import read_legs
from tests.support import run_sql_definition, make_legs, collect_sorted_rows


def routes(spark, edges):
    return make_legs(
        spark, *({"origin": origin, "dest": dest} for origin, dest in edges)
    )


def test_min_hops_follows_directed_edges_and_picks_smallest_predecessor(spark):
    legs = routes(spark, ["SC", "SB", "CD", "BD", "DS", "ES"])
    assert collect_sorted_rows(paths.find_min_hops(legs, "S")) == [
        ("B", 1, "S"),
        ("C", 1, "S"),
        ("D", 2, "B"),
        ("S", 0, None),
    ]
    assert collect_sorted_rows(paths.find_min_hops(legs, "nowhere")) == [
        ("nowhere", 0, None)
    ]


def test_min_air_times_prefers_faster_path_with_more_hops(spark):
    edges = [
        ("S", "A", 10),
        ("A", "B", 10),
        ("B", "C", 10),
        ("S", "C", 100),
        ("C", "D", 1),
        ("S", "B", 20),
    ]
    legs = make_legs(
        spark,
        *(
            {"origin": origin, "dest": dest, "air_time": minutes}
            for origin, dest, minutes in edges
        ),
    )
    expected = [("A", 10, 1), ("B", 20, 1), ("C", 30, 2), ("D", 31, 3), ("S", 0, 0)]
    assert collect_sorted_rows(paths.find_min_air_times(legs, "S")) == expected


def test_minimum_connection_time_applies_only_after_first_leg(spark):
    flights = [
        ("SA", 759, 800),
        ("SA", 800, 900),
        ("AB", 929, 1000),
        ("AB", 930, 100),
        ("BC", 200, 300),
    ]
    fields = ["flight_num", "origin", "dest", "dep_time", "arr_time"]
    legs = make_legs(
        spark,
        *(
            dict(zip(fields, [n, *route, *times]))
            for n, (route, *times) in enumerate(flights)
        ),
    )
    assert collect_sorted_rows(
        paths.find_earliest_arrivals(legs, "S", datetime(2007, 1, 1, 8))
    ) == [
        ("A", datetime(2007, 1, 1, 9)),
        ("B", datetime(2007, 1, 2, 1)),
    ]


@pytest.mark.parametrize("session", ["spark", "large_cluster"])
def test_pagerank_matches_power_iteration_with_self_loops_sinks_and_sources(
    request, session
):
    edges = ["AB", "AB", "AC", "BA", "BB", "CD", "EA", "EF"]
    nodes = sorted(set("".join(edges)))
    weights = np.array(
        [[edges.count(origin + dest) for dest in nodes] for origin in nodes],
        dtype=float,
    )
    weights[weights.sum(axis=1) == 0] = 1
    scores = np.full(len(nodes), 1 / len(nodes))
    for _ in range(20):
        scores = 0.15 / len(nodes) + 0.85 * scores @ (
            weights / weights.sum(axis=1, keepdims=True)
        )
    result = dict(
        collect_sorted_rows(
            pagerank(routes(request.getfixturevalue(session), [*edges, ("A", None)]))
        )
    )
    assert result == pytest.approx(dict(zip(nodes, scores)), rel=1e-12)


def test_connected_components_span_long_chains_and_are_scoped_per_carrier(spark):
    chain = [
        {"origin": origin, "dest": dest}
        for origin, dest in pairwise(f"C{i:05d}" for i in range(20_001))
    ]
    other_legs = [
        {"origin": "Z", "dest": "Z"},
        {"carrier": "AX", "origin": "Z", "dest": "C00499"},
    ]
    result = find_carrier_components(make_legs(spark, *chain, *other_legs))
    assert Counter(
        collect_sorted_rows(result, "carrier", "component", "component_size")
    ) == {
        ("WX", "C00000", 20_001): 20_001,
        ("WX", "Z", 1): 1,
        ("AX", "C00499", 2): 2,
    }


def test_detects_synthetic_markets_despite_trunk_routes(spark):
    regions = [[f"{region}{i}" for i in range(6)] for region in "ABCD"]
    local_edges = [pair for region in regions for pair in combinations(region, 2)]
    trunk_edges = list(combinations([region[0] for region in regions], 2))
    result = find_markets(
        routes(
            spark,
            [
                *local_edges * 3,
                *trunk_edges * 2,
                ("I1", "I2"),
                ("LOOP", "LOOP"),
                ("A1", None),
            ],
        )
    )
    expected = {code: (region[0], 6) for region in regions for code in region}
    expected |= {"I1": ("I1", 2), "I2": ("I1", 2), "LOOP": ("LOOP", 1)}
    assert {
        row.iata: (row.market, row.market_size) for row in result.collect()
    } == expected


def test_sample_markets_exceed_modularity_threshold(spark, sample_dir):
    airports = find_markets(read_legs(spark, sample_dir)).collect()
    market_by_iata = {row.iata: row.market for row in airports}
    market_pairs = [
        (market_by_iata[leg["origin"]], market_by_iata[leg["dest"]])
        for leg in run_sql_definition("route_legs", sample_dir)
    ]
    intra_market_share = sum(origin == dest for origin, dest in market_pairs) / len(
        market_pairs
    )
    null_model_share = sum(
        (n / (2 * len(market_pairs))) ** 2
        for n in Counter(market for pair in market_pairs for market in pair).values()
    )
    assert intra_market_share - null_model_share > 0.28
    assert sum(row.inside_share * row.n_movements for row in airports) == pytest.approx(
        2 * len(market_pairs) * intra_market_share
    )
