import math
from random import Random

import pytest

from skyledger.functions.geo import EARTH_RADIUS_MILES
from skyledger.operators.nearest import find_nearest_sites
from tests.support import assert_same_rows, make_df, collect_sorted_rows

SCHEMA = "name string, lat double, long double"


def miles_between(a, b):
    lat_a, long_a, lat_b, long_b = map(math.radians, (*a, *b))
    longitude_term = (
        math.cos(lat_a) * math.cos(lat_b) * math.sin((long_b - long_a) / 2) ** 2
    )
    return (
        2
        * EARTH_RADIUS_MILES
        * math.asin(math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + longitude_term))
    )


def assert_matches_brute_force(spark, query_points, sites, radius_miles=25):
    def find_nearest(coords):
        miles, site = min(
            (miles_between(coords, site_coords), name) for name, *site_coords in sites
        )
        return (site, miles) if miles <= radius_miles else (None, None)

    result = find_nearest_sites(
        make_df(spark, SCHEMA, query_points),
        make_df(spark, SCHEMA, sites),
        "name",
        radius_miles,
    )
    assert_same_rows(
        collect_sorted_rows(result, "name", "site", "miles"),
        [(name, *find_nearest(coords)) for name, *coords in query_points],
    )


def test_nearest_site_handles_antimeridian_pole_and_ties(spark):
    sites = [
        ("west", 10.0, -179.9),
        ("over", 89.9, 180.0),
        ("b", 40.0, 5.0),
        ("a", 40.0, 5.0),
    ]
    query_points = [
        ("east", 10, 179.9),
        ("polar", 89.9, 0),
        ("tied", 40.1, 5),
        ("same", 40, 5),
        ("far", 40.37, 5),
    ]
    assert_matches_brute_force(spark, query_points, sites)


def test_matches_brute_force_inside_and_outside_dense_cluster(spark):
    rng = Random(5)

    def generate_points(prefix, n_points, stddev_degrees):
        return [
            (
                f"{prefix}{n}",
                rng.gauss(40, stddev_degrees),
                rng.gauss(-90, stddev_degrees),
            )
            for n in range(n_points)
        ]

    sites = generate_points("dense", 700, 0.01) + generate_points("sparse", 20, 1)
    assert_matches_brute_force(
        spark,
        generate_points("in", 200, 0.01) + generate_points("out", 200, 0.5),
        sites,
    )


def test_rejects_negative_search_radius(spark):
    points = make_df(spark, SCHEMA, [])
    with pytest.raises(ValueError, match="negative"):
        find_nearest_sites(points, points, "name", -1)
