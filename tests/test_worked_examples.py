"""Tests for the report queries, using small synthetic datasets and hand-computed expected results."""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest

from skyledger.catalog import discover_queries
from tests.support import assert_same_rows, leg_rows, write_tables

AB, BA = ("AAA", "BBB"), ("BBB", "AAA")


def airport(seq, iata, name, lat=None, long=None):
    return seq, iata, name, f"{iata} City", "CA", "USA", lat, long


def put(seq, day, value, qualifier="airport", second=0):
    return seq, datetime(2007, 1, day, 0, 0, second), "AAA", qualifier, value


def make_requests(kind, *payloads):
    """Build lookup requests with IDs starting at 1, duplicating each to simulate redelivery."""
    return [
        {"request_id": request_id, "kind": kind, **payload}
        for request_id, payload in enumerate(payloads, 1)
    ] * 2


def between(origin, dest, **extra_fields):
    return {"origin": origin, "dest": dest, **extra_fields}


# T1 is WX's most used aircraft, but T2, T3 and T4 together make Jet its top model.
# AX and ZZ tie on flight count, and ZZ has a null tail number.
ROUTE_INPUTS = {
    "legs": leg_rows(
        {"dep_delay": 10, "arr_delay": -4},
        {"dep_delay": 20, "arr_delay": None},
        {"tail_num": "T3", "air_time": None},
        {"tail_num": "T2", "day": 32},
        {"tail_num": "T4", "arr_delay": 12},
        {"carrier": "ZZ", "tail_num": None, "dep_delay": None, "arr_delay": None},
        {"carrier": "AX", "tail_num": "T9"},
        {"carrier": None, "air_time": 120},
        between(*BA, tail_num="T2", air_time=None),
        between(*BA, air_time=None),
        between("AAA", None),
    ),
    "planes": [
        ("T1", "Prop"),
        ("T1", "Prop"),
        ("T2", "Jet"),
        ("T2", "Wing"),
        ("T3", "Jet"),
        ("T4", "Jet"),
        ("T9", None),
    ],
    "carriers": [("WX", "Westair"), ("AX", None)],
    "airport_records": [airport(2, "AAA", " Alpha\t"), airport(1, "AAA", "Old")],
    "lookup_requests": make_requests(
        "route", between(*BA), between("aaa", "BBB"), between(None, None)
    ),
}
ROUTE_RESULTS = {
    "route_avg_duration": [(*AB, 60.0), (*BA, None)],
    "carrier_avg_delays": [
        (*AB, "WX", 6.0, 2.0),
        (*AB, "AX", 0.0, 0.0),
        (*AB, "ZZ", None, None),
        (*BA, "WX", 0.0, 0.0),
    ],
    "carrier_frequency": [
        (*AB, "WX", 5),
        (*AB, "AX", 1),
        (*AB, "ZZ", 1),
        (*BA, "WX", 2),
    ],
    "sort_by_frequency": [
        (*AB, "WX", 5),
        (*AB, "AX", 1),
        (*AB, "ZZ", 1),
        (*BA, "WX", 2),
    ],
    "carrier_rank": [
        (*AB, "WX", 5, 1),
        (*AB, "AX", 1, 2),
        (*AB, "ZZ", 1, 3),
        (*BA, "WX", 2, 1),
    ],
    "join_route_duration": [
        (*AB, "WX", 6.0, 2.0, 60.0),
        (*AB, "AX", 0.0, 0.0, 60.0),
        (*AB, "ZZ", None, None, 60.0),
        (*BA, "WX", 0.0, 0.0, None),
    ],
    "join_carrier_frequency": [
        (*AB, "WX", 6.0, 2.0, 5),
        (*AB, "AX", 0.0, 0.0, 1),
        (*AB, "ZZ", None, None, 1),
        (*BA, "WX", 0.0, 0.0, 2),
    ],
    "join_top_aircraft": [
        (*AB, "WX", 5, "T1", 2),
        (*AB, "AX", 1, "T9", 1),
        (*AB, "ZZ", 1, None, None),
        (*BA, "WX", 2, "T1", 1),
    ],
    "aircraft_frequency": [
        (*AB, "WX", "T1", 2, 1),
        (*AB, "WX", "T2", 1, 2),
        (*AB, "WX", "T3", 1, 3),
        (*AB, "WX", "T4", 1, 4),
        (*AB, "AX", "T9", 1, 1),
        (*BA, "WX", "T1", 1, 1),
        (*BA, "WX", "T2", 1, 2),
    ],
    "most_used_aircraft": [
        (*AB, "WX", "T1", 2),
        (*AB, "AX", "T9", 1),
        (*BA, "WX", "T1", 1),
    ],
    "most_used_model": [
        (*AB, "WX", 5, 5, "Jet", 3),
        (*AB, "AX", 1, 0, None, None),
        (*AB, "ZZ", 1, 0, None, None),
        (*BA, "WX", 2, 2, "Jet", 1),
    ],
    "carrier_names": [
        (*AB, "WX", "Westair", 5, 1),
        (*AB, "AX", None, 1, 2),
        (*AB, "ZZ", None, 1, 3),
        (*BA, "WX", "Westair", 2, 1),
    ],
    "route_report": [
        (*AB, "WX", "Alpha", None, "Westair", 1, 5, 6.0, 2.0, 60.0, "Jet"),
        (*AB, "AX", "Alpha", None, None, 2, 1, 0.0, 0.0, 60.0, None),
        (*AB, "ZZ", "Alpha", None, None, 3, 1, None, None, 60.0, None),
        (*BA, "WX", None, "Alpha", "Westair", 1, 2, 0.0, 0.0, None, "Jet"),
    ],
    "route_competition": [
        (*AB, 7, 3, "WX", 5 / 7, 27 / 49),
        (*BA, 2, 1, "WX", 1.0, 1.0),
    ],
    "route_delay_percentiles": [
        (*AB, "WX", 4, 0, 12, 12, 12),
        (*AB, "AX", 1, 0, 0, 0, 0),
        (*BA, "WX", 2, 0, 0, 0, 0),
    ],
    "batch_route_lookups": [(1, "WX", 1, 2, 0.0, 0.0, None)],
}

# The second record overwrites the first, and the last has an invalid date. Only January has flights in both years.
CALENDAR_INPUTS = {
    "legs": leg_rows(
        {"dep_delay": 500, "tail_num": "T0"},
        {"dep_delay": 10, "arr_delay": 15, "distance": None},
        {"flight_num": 2891, "dep_delay": 20, "arr_delay": 14, "tail_num": None},
        {"day": 7, "dest": "CCC", "dep_delay": 60, "arr_delay": None, "cancelled": 1},
        {"day": 8, "dep_delay": None, "arr_delay": 1},
        between(*BA, month=12, carrier="AX"),
        between(*BA, year=2008, arr_delay=6),
        {"month": 2, "day": 30},
    ),
    "planes": [("T1", "Prop"), ("T1", "Wing")],
    "carriers": [("WX", "Westair")],
    "airport_records": [airport(1, "AAA", "Alpha"), airport(2, "BBB", None)],
    "lookup_requests": make_requests(
        "flights",
        *(
            {"date_prefix": prefix}
            for prefix in ("200701", "20070101", "200703", "20070230", "2007", None)
        ),
    ),
}
ALPHA = ("Alpha", "AAA City")
BETA = (None, "BBB City")
CALENDAR_RESULTS = {
    "route_year_over_year": [
        (*AB, 3, 0, "closed", 10.0, None),
        ("AAA", "CCC", 1, 0, "closed", None, None),
        (*BA, 0, 1, "opened", None, 6.0),
    ],
    "monthly_top_routes": [
        (200701, 1, *AB, 3, None),
        (200701, 2, "AAA", "CCC", 1, None),
        (200712, 1, *BA, 1, None),
        (200801, 1, *BA, 1, 1),
    ],
    "flight_details": [
        (2, "20070101", "WX", 10, *AB, "T1", "Westair", *ALPHA, *BETA, "Prop"),
        (3, "20070101", "WX", 2891, *AB, None, "Westair", *ALPHA, *BETA, None),
        (
            4,
            "20070107",
            "WX",
            10,
            "AAA",
            "CCC",
            "T1",
            "Westair",
            *ALPHA,
            None,
            None,
            "Prop",
        ),
        (5, "20070108", "WX", 10, *AB, "T1", "Westair", *ALPHA, *BETA, "Prop"),
        (6, "20071201", "AX", 10, *BA, "T1", None, *BETA, *ALPHA, "Prop"),
        (7, "20080101", "WX", 10, *BA, "T1", "Westair", *BETA, *ALPHA, "Prop"),
    ],
    "batch_period_counts": [
        (1, "200701", "month", 3, 4),
        (2, "20070101", "day", 1, 2),
        (3, "200703", "month", 0, 0),
        (4, "20070230", "invalid", None, None),
        (5, "2007", "invalid", None, None),
        (6, None, "invalid", None, None),
    ],
    "carrier_monthly_performance": [
        ("WX", 200701, "Westair", 4, 1, 2 / 3, 30.0, 10.0, 2, 1),
        ("WX", 200801, "Westair", 1, 0, 1.0, 0.0, 6.0, 1, 1),
        ("AX", 200712, None, 1, 0, 1.0, 0.0, 0.0, 1, 1),
    ],
    "period_rollup": [
        ("20070101", "day", 2, 1, 300, 15.0, 14.5),
        ("20070107", "day", 1, 1, 300, 60.0, None),
        ("20070108", "day", 1, 1, 300, None, 1.0),
        ("20071201", "day", 1, 1, 300, 0.0, 0.0),
        ("20080101", "day", 1, 1, 300, 0.0, 6.0),
        ("200701", "month", 4, 2, 900, 30.0, 10.0),
        ("200712", "month", 1, 1, 300, 0.0, 0.0),
        ("200801", "month", 1, 1, 300, 0.0, 6.0),
        ("2007", "year", 5, 3, 1200, 22.5, 7.5),
        ("2008", "year", 1, 1, 300, 0.0, 6.0),
        ("", "all", 6, 3, 1500, 18.0, 7.2),
    ],
    "airport_traffic": [
        ("AAA", "Alpha", "CA", 4, 2, 2, "WX", 30.0, 3.0),
        ("BBB", None, "CA", 2, 3, 1, "AX", 0.0, 10.0),
        ("CCC", None, None, 0, 1, 0, None, None, None),
    ],
    "rolling_airport_delay": [
        ("AAA", "20070101", 2, 15.0, 2, 15.0),
        ("AAA", "20070107", 1, 60.0, 3, 30.0),
        ("AAA", "20070108", 1, None, 2, 60.0),
        ("BBB", "20071201", 1, 0.0, 1, 0.0),
        ("BBB", "20080101", 1, 0.0, 1, 0.0),
    ],
    "source_counts": [(8, 3, 1, 6, 3, 7)],
    "overwritten_flights": [
        (1, 2, "20070101", "WX", 10, *AB, "tail_num,distance,dep_delay,arr_delay", True)
    ],
    "orphan_codes": [
        ("dest", "CCC", 1, 4),
        ("carrier", "AX", 1, 6),
        ("tail_num", "T0", 1, 1),
    ],
    "carrier_coverage_gaps": [
        ("WX", date(2007, 1, 2), date(2007, 1, 6), 5),
        ("WX", date(2007, 1, 9), date(2007, 12, 31), 357),
    ],
}

# The name changes at midnight on the 2nd, is written again on the 3rd, and is cleared just after midnight on the 4th.
NAME_INPUTS = {
    "legs": leg_rows({}, {"day": 2}, {"day": 4}, {"day": 5}, {"origin": "ZZZ"}),
    "airport_records": [airport(1, "AAA", "Alpha", "1.50")],
    "airport_puts": [
        put(1, 4, None, second=1),
        put(2, 2, " New"),
        put(2, 2, " New"),
        put(3, 3, " New"),
        put(4, 1, "x", "City"),
    ],
    "lookup_requests": make_requests(
        "airport",
        {"iata": "AAA", "wanted": ["lat", "lat", "City", None, "long"]},
        {"iata": "aaa"},
        {"iata": "AAA", "wanted": []},
    ),
}
ALPHA_ATTRIBUTES = {
    "airport": "Alpha",
    "city": "AAA City",
    "state": "CA",
    "country": "USA",
    "lat": "1.50",
    "long": None,
}
NAME_RESULTS = {
    "airport_history": [
        (
            "AAA",
            "airport",
            1,
            " New",
            datetime(2007, 1, 2),
            datetime(2007, 1, 4, 0, 0, 1),
        ),
        ("AAA", "airport", 2, None, datetime(2007, 1, 4, 0, 0, 1), None),
        ("AAA", "City", 1, "x", datetime(2007, 1, 1), None),
    ],
    "flights_airport_as_of": [
        (1, "20070101", "AAA", "Alpha", None),
        (2, "20070102", "AAA", "New", 2),
        (3, "20070104", "AAA", "New", 3),
        (4, "20070105", "AAA", None, 1),
        (5, "20070101", "ZZZ", None, None),
    ],
    "batch_airport_lookups": [
        (1, "lat", "AAA", "1.50"),
        (1, "long", "AAA", None),
        *((3, name, "AAA", value) for name, value in ALPHA_ATTRIBUTES.items()),
    ],
}

MILES_PER_DEGREE = 3958.8 * math.pi / 180
EXAMPLES = {
    **{name: (ROUTE_INPUTS, rows) for name, rows in ROUTE_RESULTS.items()},
    **{name: (CALENDAR_INPUTS, rows) for name, rows in CALENDAR_RESULTS.items()},
    **{name: (NAME_INPUTS, rows) for name, rows in NAME_RESULTS.items()},
    "count_row_keys": (
        {
            "flight_cells": [
                (seq, *cell, None)
                for seq, cell in enumerate(["cx", "cx", "cx", "bx", "by", "ax", "az"])
            ]
        },
        [(3, 5, 7, "a", 2)],
    ),
    "text_key_collisions": (
        {
            "legs": leg_rows(
                between("AB", "CDE"),
                between("AB", "CDE"),
                between("ABC", "DE"),
                between("abc", "DE"),
            )
        },
        [("AB", "CDE", "ABCDE", 2, 2), ("ABC", "DE", "ABCDE", 1, 2)],
    ),
    "route_distance_check": (
        {
            "legs": leg_rows(
                {"distance": 70},
                {"distance": 111},
                between(*BA, distance=111),
                {"dest": "CCC"},
            ),
            "airport_records": [
                airport(1, "AAA", "", "0", "179.5"),
                airport(2, "BBB", "", "0", " -179.5"),
                airport(3, "CCC", "", "91", "0"),
            ],
        },
        [
            (*AB, 70, MILES_PER_DEGREE, False),
            (*BA, 111, MILES_PER_DEGREE, True),
            ("AAA", "CCC", 300, None, None),
        ],
    ),
    "air_time_outliers": (
        {
            "legs": leg_rows(
                *[{}] * 8,
                {"air_time": 56},
                {"air_time": 43},
                *[between(*BA)] * 8,
                between(*BA, air_time=900),
            )
        },
        [(10, *AB, 43, 50.0, 0.0)],
    ),
    "aircraft_turnarounds": (
        {
            "legs": leg_rows(
                between(*BA, day=2, dep_time=145, arr_time=300),
                {"dep_time": 2330, "arr_time": 100},
                between("CCC", "AAA", day=2, dep_time=250),
                {"day": 3, "dep_time": 975},
            )
        },
        [(1, 2, "T1", "BBB", 45, True), (3, 1, "T1", "CCC", -10, False)],
    ),
    "one_stop_routes": (
        {
            "legs": leg_rows(
                *(
                    between(*route, air_time=air_time)
                    for route, air_time in [
                        ("AX", 10),
                        ("AX", 11),
                        ("XB", 20),
                        ("AY", 1),
                        ("YB", 30),
                    ]
                ),
                between("A", "B", air_time=0),
            ),
            "lookup_requests": make_requests(
                "route", *(between(*route) for route in ("AB", "AB", "AX", "BA", "AA"))
            ),
        },
        [("A", "B", 2, 2, "X", 31), ("B", "A", 1, 0, None, None)],
    ),
}


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    def run_query(name, data_dir):
        return queries[name](spark, data_dir).collect()

    queries = discover_queries()
    pool = ThreadPoolExecutor(4)
    input_dirs = {
        name: write_tables(tmp_path_factory.mktemp(name), tables)
        for name, (tables, _) in EXAMPLES.items()
    }
    yield {
        name: pool.submit(run_query, name, input_dir)
        for name, input_dir in input_dirs.items()
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(outputs, name):
    assert_same_rows(outputs[name].result(), EXAMPLES[name][1])


def test_sort_by_frequency_returns_rows_in_order(outputs):
    assert outputs["sort_by_frequency"].result() == ROUTE_RESULTS["sort_by_frequency"]
