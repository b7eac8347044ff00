from datetime import date

import pytest

from skyledger.plans.loading.airports import write_airports
from skyledger.plans.loading.flights import write_flights
from skyledger.plans.loading.routes import write_routes
from skyledger.plans.lookups import keyed
from skyledger.sources.warehouse import Warehouse
from tests.support import make_df, make_legs, plain, get_query_plan, collect_sorted_rows

LEGS = [
    {"flight_num": 9, "tail_num": "T2", "air_time": 50, "dep_delay": 5},
    {"flight_num": 10, "air_time": 60, "dep_delay": -1},
    {"flight_num": 10, "tail_num": None, "air_time": None, "dep_delay": 8},
    {"day": 2, "carrier": "BX", "tail_num": None, "air_time": None, "dep_delay": None},
    {"month": 10, "carrier": "AX", "air_time": 70},
    {"carrier": None, "air_time": 100},
]


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("lookups")))
    airport_records = [
        (1, "AAA", "Old"),
        (2, "AAA", " Alpha\t", None, "NA", "USA", "34.50", "-117"),
        (3, "aaa", "Other"),
    ]
    write_airports(make_df(spark, "airport_records", airport_records), warehouse)
    write_flights(make_legs(spark, *LEGS), warehouse)
    write_routes(make_legs(spark, *LEGS), warehouse)
    return warehouse


def test_airport_lookup_returns_all_or_selected_attributes(loaded):
    airports = loaded.table("airports")
    assert collect_sorted_rows(keyed.find_airport(airports, "AAA")) == [
        ("AAA", "Alpha", None, "NA", "USA", "34.50", "-117")
    ]
    assert collect_sorted_rows(
        keyed.find_airport(airports, "AAA", ["lat", "airport", "lat"])
    ) == [("AAA", "34.50", "Alpha")]
    assert collect_sorted_rows(keyed.find_airport(airports, "AAA ")) == []
    with pytest.raises(ValueError, match="elevation"):
        keyed.find_airport(airports, "AAA", ["elevation"])


def test_route_lookup_ranks_carriers_by_frequency_and_averages_all_records(loaded):
    assert plain(keyed.find_route(loaded.table("routes"), "AAA", "BBB").collect()) == (
        ("AAA", "BBB", "WX", 1, 3, 4.0, 0.0, "T1", 1, 70.0),
        ("AAA", "BBB", "AX", 2, 1, 0.0, 0.0, "T1", 1, 70.0),
        ("AAA", "BBB", "BX", 3, 1, None, 0.0, None, None, 70.0),
    )
    assert (
        collect_sorted_rows(keyed.find_route(loaded.table("routes"), "BBB", "AAA"))
        == []
    )


def test_day_lookup_sorts_by_flight_id_in_byte_order(loaded):
    result = keyed.flights_on_day(loaded.table("flights"), "20070101")
    assert [
        (row.scan_pos, row.flight_id, row.tail_num) for row in result.collect()
    ] == [
        (1, "WX10AAABBB", None),
        (2, "WX9AAABBB", "T2"),
    ]
    assert "EqualTo(day_key,20070101)" in get_query_plan(result)


def test_month_lookup_returns_union_of_its_days(loaded):
    flights = loaded.table("flights")
    assert collect_sorted_rows(
        keyed.flights_in_month(flights, "200701"), "day_key"
    ) == [("20070101",)] * 2 + [("20070102",)]
    assert collect_sorted_rows(keyed.flights_in_month(flights, "200702")) == []
    assert collect_sorted_rows(keyed.flights_on_day(flights, "20070201")) == []


@pytest.mark.parametrize(
    "find, period",
    [(keyed.flights_on_day, "20071001"), (keyed.flights_in_month, "200710")],
)
def test_lookup_prunes_other_month_partitions(loaded, find, period):
    files = find(loaded.table("flights"), period).inputFiles()
    assert {file.split("/")[-2] for file in files} == {"ym=200710"}


@pytest.mark.parametrize(
    "period",
    [
        "2007",
        "2007-01",
        "200713",
        "20070230",
        "2007011",
        "20070101\n",
        "２００７０１",
        "",
    ],
)
@pytest.mark.parametrize("find", [keyed.flights_on_day, keyed.flights_in_month])
def test_lookup_rejects_invalid_periods(loaded, find, period):
    with pytest.raises(ValueError, match="YYYYMM"):
        find(loaded.table("flights"), period)


def test_raw_leg_lookup_includes_superseded_records_and_flight_number_is_optional(
    spark,
):
    legs = make_legs(spark, *LEGS)
    assert collect_sorted_rows(
        keyed.find_raw_legs(legs, date(2007, 1, 1), 10), "seq"
    ) == [(2,), (3,), (6,)]
    assert collect_sorted_rows(keyed.find_raw_legs(legs, date(2007, 1, 1)), "seq") == [
        (1,),
        (2,),
        (3,),
        (6,),
    ]


def test_preview_limit_counts_row_keys_not_cells(spark):
    versions = [
        (1, "b", "x", "1"),
        (2, "a", "y", "2"),
        (3, "a", "x", "3"),
        (4, "a", "y", None),
    ]
    cells = make_df(spark, "flight_cells", versions)
    assert collect_sorted_rows(keyed.first_rows(cells, 1)) == [
        ("a", "x", "3", 1, 1),
        ("a", "y", None, 1, 2),
    ]
    assert collect_sorted_rows(keyed.first_rows(cells, 0)) == []
