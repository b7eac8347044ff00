import pytest

from skyledger.plans.operations.itineraries import build_multi_leg_itineraries
from skyledger.plans.operations.rotations import find_propagated_delays
from skyledger.plans.operations.transfers import count_connections
from tests.support import make_legs, collect_sorted_rows


def test_itinerary_sorts_unscheduled_legs_last(spark):
    legs = make_legs(
        spark,
        {"origin": "CCC", "dest": "DDD", "sched_dep_time": None, "distance": None},
        {"origin": "BBB", "dest": "CCC", "sched_dep_time": 1100},
        {},
        {"flight_num": 11},
    )
    assert collect_sorted_rows(build_multi_leg_itineraries(legs)) == [
        ("20070101", "WX", 10, 3, "AAA-BBB,BBB-CCC,CCC-DDD", "AAA", "DDD", 600, True)
    ]


def test_delay_propagates_across_partitions_until_on_time_arrival(spark):
    shuttle_legs = [
        {
            "flight_num": n,
            "origin": "AB"[n % 2],
            "dest": "BA"[n % 2],
            "dep_delay": 15,
            "arr_delay": 15,
        }
        for n in range(400)
    ]
    shuttle_legs[299]["arr_delay"] = 14
    assert collect_sorted_rows(
        find_propagated_delays(make_legs(spark, *shuttle_legs)),
        "root_seq",
        "n_following",
        "knock_on_minutes",
    ) == [
        (1, 299, 299 * 15),
        (301, 99, 99 * 15),
    ]


@pytest.mark.parametrize(
    "waits, expected", [((30, 180), (2, 1)), ((0, 29), (1, 1)), ((30, 4000), (4, 3))]
)
def test_connection_window_is_inclusive_and_crosses_midnight(spark, waits, expected):
    onward_flights = [
        (2, 19, "WX"),
        (2, 20, "WX"),
        (2, 250, "AX"),
        (2, 251, "WX"),
        (4, 100, "WX"),
    ]
    departures = (
        {
            "origin": "BBB",
            "dest": "CCC",
            "flight_num": dep_time,
            "day": day,
            "dep_time": dep_time,
            "carrier": carrier,
        }
        for day, dep_time, carrier in onward_flights
    )
    connection_counts = count_connections(
        make_legs(spark, {"arr_time": 2350}, *departures), *waits
    )
    assert collect_sorted_rows(connection_counts.filter("iata = 'BBB'")) == [
        ("BBB", "20070101", 1, *expected)
    ]
