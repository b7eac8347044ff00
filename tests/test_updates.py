"""Tests for incremental loads and withdrawals. In any order, the result must match a full load of the remaining files.

Some input lines are intentionally malformed.
"""

import pytest

from skyledger.definitions import load_sql_definition, prepend_view_definitions
from skyledger.plans.loading import flights, routes
from skyledger.plans.loading.reconcile import load_flights_and_routes
from skyledger.plans.loading.resumable import ResumableFlightLoad
from skyledger.schemas import FLIGHT_DETAILS, FLIGHT_KEY
from skyledger.sources.tables import Batch
from skyledger.sources.warehouse import Warehouse
from tests.support import (
    AIRPORT_HEADER,
    FLIGHT_HEADER,
    assert_same_rows,
    line_rows,
    make_legs,
    make_lines,
    collect_sorted_rows,
    run_sql,
    stopped_before_writing,
    write_files,
    write_tables,
)

FILES = {
    "a.csv": [
        FLIGHT_HEADER,
        "2007,1,1,WX,10,AAA,BBB,901,1010,T1,300,50",
        "2007,1,1,WX,10,AAA,BBB,902,1010,T1,300,NA",
        "2007,2,1,WX,10,AAA,BBB,903,1010,T1,300,60",
        "2007,2,30,WX,10,AAA,CCC,904,1010,T1,300,NA",
        "2007,1,1,WX",
    ],
    "b.csv": [
        FLIGHT_HEADER,
        "2007,1,1,WX,10,AAA,BBB,911,NA,,300,70",
        *(f"2007,3,{day},AX,10,AAA,BBB,912,1010,T2,300,40" for day in range(1, 8)),
        "2007,3,1,AX,11,AAA,DDD,913,1010,T2,300,40",
        "2007,3,1,NA,12,AAA,CCC,914,1010,T2,300,45",
    ],
    "c.csv": [FLIGHT_HEADER, "2007,1,1,WX,10,AAA,BBB,921,1010,T3,300,80", ""],
    "d.csv": [FLIGHT_HEADER],
}
CORRECTED = {
    "b.csv": [FLIGHT_HEADER, "2007,1,1,WX,10,AAA,BBB,931,1010,T4,300,55", "cut"]
}
TABLES = [
    "staged_flight_lines",
    "loaded_files",
    "flight_line_quarantine",
    "flights",
    "route_totals",
    "routes",
]
REJECTED_SQL = """-- uses: parsed_flight_lines, accepted_flight_lines
SELECT file_name, byte_offset FROM parsed_flight_lines ANTI JOIN accepted_flight_lines USING (file_name, byte_offset)"""


def select_files(stems):
    return {f"{stem}.csv": FILES[f"{stem}.csv"] for stem in stems}


def versions(warehouse):
    return [warehouse.table(name).version() for name in TABLES]


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse", buckets=3)


@pytest.fixture
def assert_holds(warehouse, tmp_path_factory):
    """Assert that the rows as physically stored match the SQL definitions of a full load of the given files."""

    def assert_matches_full_load(files):
        data_dir = write_tables(
            tmp_path_factory.mktemp("expected"), {"flight_lines": line_rows(files)}
        )
        for table_name, columns, sql in [
            (
                "flights",
                [*FLIGHT_KEY, *FLIGHT_DETAILS],
                load_sql_definition("load_flights"),
            ),
            ("routes", ["*"], load_sql_definition("load_routes")),
            (
                "flight_line_quarantine",
                ["file_name", "position"],
                prepend_view_definitions(REJECTED_SQL),
            ),
        ]:
            actual_df = warehouse.table(table_name).read().select(*columns)
            assert_same_rows(
                actual_df.collect(),
                [row[: len(actual_df.columns)] for row in run_sql(sql, data_dir)[1]],
            )

    return assert_matches_full_load


def test_late_files_are_merged_in_name_order_and_rerun_is_noop(
    spark, warehouse, assert_holds
):
    flights.load_flight_files(make_lines(spark, select_files("a")), warehouse)
    routes.load_route_files(make_lines(spark, select_files("a")), warehouse)
    february_files = warehouse.table("flights").read([200702]).inputFiles()
    for stems in ("ac", "abcd"):
        ResumableFlightLoad(warehouse).run(
            make_lines(
                spark, select_files(stems) | {"a.csv": [FLIGHT_HEADER, "never read"]}
            )
        )
        assert_holds(select_files(stems))
    versions_before = versions(warehouse)
    ResumableFlightLoad(warehouse).run(make_lines(spark, FILES))
    assert (
        versions(warehouse) == versions_before
        and warehouse.table("flights").read([200702]).inputFiles() == february_files
    )


@pytest.mark.parametrize("stop", ["flights", "route_totals", "routes"])
def test_load_interrupted_between_table_writes_resumes_with_new_files(
    spark, warehouse, assert_holds, stop
):
    load_flights_and_routes(make_lines(spark, select_files("a")), warehouse)
    with stopped_before_writing(stop):
        ResumableFlightLoad(warehouse).run(make_lines(spark, select_files("ab")))
    ResumableFlightLoad(warehouse).run(make_lines(spark, select_files("c")))
    assert_holds(select_files("abc"))


def test_withdrawn_files_are_excluded_until_corrected_version_is_loaded(
    spark, warehouse, assert_holds
):
    load_flights_and_routes(make_lines(spark, FILES), warehouse)
    loader = ResumableFlightLoad(warehouse)
    february_files = warehouse.table("flights").read([200702]).inputFiles()
    for file_name, remaining_stems in [("c.csv", "abd"), ("b.csv", "ad")]:
        loader.withdraw([file_name])
        assert_holds(select_files(remaining_stems))
    assert warehouse.table("flights").partitions() == [200701, 200702]
    assert warehouse.table("flights").read([200702]).inputFiles() == february_files

    versions_before = versions(warehouse)
    loader.withdraw(["b.csv", "c.csv"])
    loader.run(make_lines(spark, select_files("ad")))
    with pytest.raises(FileNotFoundError, match="typo.csv"):
        loader.withdraw(["a.csv", "typo.csv"])
    assert versions(warehouse) == versions_before

    loader.run(make_lines(spark, select_files("ad") | CORRECTED))
    assert_holds(select_files("ad") | CORRECTED)
    assert collect_sorted_rows(loader.report()) == [
        ("a.csv", 5, 2, 1, 2),
        ("b.csv", 2, 1, 1, 0),
        ("d.csv", 0, 0, 0, 0),
    ]
    loader.withdraw(loader.finished_files())
    assert_holds({})


@pytest.mark.parametrize("stop", ["flight_line_quarantine", "flights", "routes"])
def test_interrupted_withdrawal_completes_when_correction_is_loaded(
    spark, warehouse, assert_holds, stop
):
    load_flights_and_routes(make_lines(spark, FILES), warehouse)
    with stopped_before_writing(stop):
        ResumableFlightLoad(warehouse).withdraw(["b.csv", "c.csv"])
    ResumableFlightLoad(warehouse).run(make_lines(spark, CORRECTED))
    assert_holds(select_files("ad") | CORRECTED)


@pytest.mark.parametrize("stop", ["flights", "routes"])
def test_interrupted_full_load_resumes_without_stale_data(
    spark, warehouse, assert_holds, stop
):
    ResumableFlightLoad(warehouse).run(make_lines(spark, FILES))
    with stopped_before_writing(stop):
        load_flights_and_routes(make_lines(spark, CORRECTED), warehouse)
    ResumableFlightLoad(warehouse).run(make_lines(spark, {}))
    assert_holds(CORRECTED)
    assert (
        collect_sorted_rows(warehouse.table("staged_flight_lines").read(), "file_name")
        == [("b.csv",)] * 2
    )


def test_staged_lines_are_not_reloaded_after_typed_records_overwrite_flights(
    spark, warehouse
):
    ResumableFlightLoad(warehouse).run(make_lines(spark, select_files("ab")))
    flights.write_flights(make_legs(spark, {"month": 6}), warehouse)
    ResumableFlightLoad(warehouse).run(make_lines(spark, select_files("c")))
    assert collect_sorted_rows(
        warehouse.table("flights").read(), "day_key", "dep_time"
    ) == [("20070101", 921), ("20070601", 900)]
    assert collect_sorted_rows(
        warehouse.table("flight_line_quarantine").read(), "file_name"
    ) == [("c.csv",)]


def test_streamed_records_take_precedence_and_survive_file_withdrawal(spark, warehouse):
    load_flights_and_routes(make_lines(spark, select_files("b")), warehouse)
    streamed_df = make_legs(spark, {"dep_time": 1})
    flights.append_records(streamed_df, Batch("feed"), warehouse)
    routes.add_to_routes(streamed_df, Batch("feed"), warehouse)
    ResumableFlightLoad(warehouse).run(make_lines(spark, select_files("c")))
    ResumableFlightLoad(warehouse).withdraw(["b.csv"])
    assert collect_sorted_rows(warehouse.table("flights").read(), "dep_time") == [(1,)]
    assert collect_sorted_rows(
        warehouse.table("routes").read(), "carrier", "carrier_rank", "n_flights"
    ) == [("WX", 1, 2)]


@pytest.mark.parametrize(
    "commands", ["resume load resume", "trial resume", "load trial resume"]
)
def test_verification_passes_regardless_of_command_order(
    shown, warehouse, tmp_path, commands
):
    lookup_files = {
        "airports.csv": [AIRPORT_HEADER, "AAA,A,B,C,D,1,2"],
        "names.csv": ["carrier,carrier_name", "WX,Wex"],
    }
    initial_dir = write_files(tmp_path / "first", FILES | lookup_files)
    corrected_dir = write_files(
        tmp_path / "second", select_files("a") | CORRECTED | lookup_files
    )
    for i, command in enumerate(commands.split()):
        shown(
            command,
            corrected_dir if i else initial_dir,
            warehouse.root,
            *["--replace"] * (command == "trial"),
        )
    assert [row[-1] for row in shown("verify", corrected_dir, warehouse.root)] == [
        "true"
    ] * 3
    rejected = collect_sorted_rows(
        warehouse.table("flight_line_quarantine").read(), "file_name", "position"
    )
    assert rejected == [("a.csv", 5), ("a.csv", 6), ("b.csv", 3)]

    assert shown("withdraw", warehouse.root, "a.csv") == [["b.csv", *"2110"]]
    assert [
        (row[4], row[-3]) for row in shown("route", warehouse.root, "AAA", "BBB")
    ] == [("1", "Wex")]
    assert collect_sorted_rows(
        warehouse.table("named_routes").read(), "dest", "n_flights"
    ) == [("BBB", 1)]
