"""Tests that compare each query with its SQL definition on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from skyledger.catalog import discover_queries
from skyledger.definitions import has_sql_definition, load_sql_definition
from tests.support import assert_same_rows, run_sql

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_sql_definition(name)]
# Exclude verify_warehouse, which reports on its three tables even when they are empty.
QUERIES_WITHOUT_SQL = [
    name for name in QUERIES if name not in [*QUERIES_WITH_SQL, "verify_warehouse"]
]
SORTED_RESULTS = {"flights_by_day", "route_lookup", "sort_by_frequency"}
WITH_LOOKUPS_OR_TIMES = [
    "air_time_outliers",
    "airport_history",
    "batch_airport_lookups",
    "batch_route_lookups",
    "carrier_network_components",
    "earliest_arrival",
    "fewest_hops",
    "flight_details",
    "flights_airport_as_of",
    "load_airports",
    "load_flights",
    "load_route_answers",
    "nearest_served_airport",
    "numbered_lines",
    "one_stop_routes",
    "refresh_routes",
    "replay_airport_log",
    "route_report",
    "stream_aircraft_sessions",
    "stream_airport_puts",
    "stream_departure_windows",
    "stream_through_legs",
    "unreadable_values",
    "withdraw_flight_files",
]
CASES = [
    *(
        (name, data, "spark")
        for data in ("sample_dir", "awkward_dir", "empty_dir")
        for name in QUERIES_WITH_SQL
    ),
    *((name, "awkward_dir", "large_cluster") for name in WITH_LOOKUPS_OR_TIMES),
]


@pytest.fixture(scope="module")
def results(request):
    """Run the selected cases concurrently, since a single small query leaves most cores idle."""

    def run_query(name, data_dir, session):
        df = QUERIES[name](session, data_dir)
        return df.columns, df.collect()

    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        case: pool.submit(run_query, case[0], *map(request.getfixturevalue, case[1:]))
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query_matches_sql_definition(case, results, request):
    name, data_fixture, _ = case
    expected_columns, expected = run_sql(
        load_sql_definition(name), request.getfixturevalue(data_fixture)
    )
    columns, rows = results.pop(case).result()
    assert columns == expected_columns
    if name in SORTED_RESULTS:
        rows = enumerate(rows)
        expected = enumerate(expected)
    assert_same_rows(rows, expected)


@pytest.mark.parametrize(
    "case", [(name, "empty_dir", "spark") for name in QUERIES_WITHOUT_SQL], ids="-".join
)
def test_query_without_sql_has_no_rows_for_empty_tables(case, results):
    assert results.pop(case).result()[1] == []
