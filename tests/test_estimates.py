from collections import defaultdict

import numpy as np
import pytest

from skyledger.plans.estimates import queries
from skyledger.plans.estimates.key_ranges import find_hot_routes, compute_split_points
from skyledger.plans.estimates.sketches import estimate_delay_quantiles
from skyledger.schemas import FLIGHT_KEY
from tests.support import run_sql_definition, make_legs, collect_sorted_rows


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_distinct_counts_are_within_five_percent(spark, request, data):
    data_dir = request.getfixturevalue(data)
    legs_by_period = defaultdict(list)
    for leg in run_sql_definition("keyed_legs", data_dir):
        legs_by_period[str(leg["ym"])].append(leg)
        legs_by_period[""].append(leg)

    actual = queries.approx_source_counts(spark, data_dir).collect()
    assert {row.date_prefix: row.n_records for row in actual} == {
        prefix: len(legs) for prefix, legs in legs_by_period.items()
    }
    for prefix, _, *estimates in actual:
        flights = {
            tuple(leg[name] for name in FLIGHT_KEY) for leg in legs_by_period[prefix]
        }
        tail_nums = {leg["tail_num"] for leg in legs_by_period[prefix]} - {None}
        exact_counts = [
            len(flights),
            len({flight[-2:] for flight in flights}),
            len(tail_nums),
        ]
        assert estimates == pytest.approx(exact_counts, rel=0.05, abs=3)


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_delay_quantiles_are_observed_values_within_rank_tolerance(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    delays = defaultdict(list)
    for leg in (
        spark.read.parquet(f"{data_dir}/legs.parquet")
        .select("origin", "dep_delay")
        .dropna()
        .collect()
    ):
        delays[leg.origin].append(leg.dep_delay)

    actual = queries.approx_delay_quantiles(spark, data_dir).collect()
    assert {row.origin: row.n_delays for row in actual} == {
        origin: len(values) for origin, values in delays.items()
    }
    for origin, _, *estimates in actual:
        values = np.array(delays[origin])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in values
            assert (
                (values < estimate).mean() - 0.002
                <= quantile
                <= (values <= estimate).mean() + 0.002
            )


def test_quantiles_are_within_tolerance_for_high_cardinality_delays(spark):
    legs = spark.range(200_000).selectExpr(
        "'HUB' AS origin", "INT(id * 7919 % 200000) AS dep_delay"
    )
    assert estimate_delay_quantiles(legs).first()[2:] == pytest.approx(
        (100_000, 180_000, 198_000), abs=400
    )


def test_hot_route_threshold_is_inclusive(spark):
    legs = make_legs(
        spark, *[{}] * 7, *[{"dest": "CCC"}] * 2, {"dest": "DDD"}, {"dest": None}
    )
    assert collect_sorted_rows(find_hot_routes(legs, one_in=5)) == [
        ("AAA", "BBB", 7, 10),
        ("AAA", "CCC", 2, 10),
    ]


def test_split_points_match_range_count_and_repeat_skewed_keys(spark):
    legs = make_legs(
        spark, {"dest": "A"}, *({"carrier": code} for code in "UVWX"), {"dest": "C"}
    )
    assert collect_sorted_rows(compute_split_points(legs, 1)) == []
    assert collect_sorted_rows(compute_split_points(legs, 3)) == [
        (1, "AAABBB"),
        (2, "AAABBB"),
    ]
    assert [key for _, key in collect_sorted_rows(compute_split_points(legs, 12))] == [
        "AAAA"
    ] * 2 + ["AAABBB"] * 8 + ["AAAC"]
