"""Tests for load quarantining, idempotency and failure recovery. Malformed lines are intentional."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from skyledger.plans.loading import airports, flights, routes
from skyledger.plans.loading.current import read_current_rows
from skyledger.plans.loading.migration import migrate_cells
from skyledger.plans.loading.raw import write_raw_records
from skyledger.plans.loading.reconcile import load_all
from skyledger.plans.loading.resumable import ResumableFlightLoad
from skyledger.plans.lookups.keyed import find_route
from skyledger.plans.routes.summary import summarize_routes
from skyledger.sources.datasets import read_input
from skyledger.sources.tables import Batch
from skyledger.sources.warehouse import Warehouse
from tests.support import (
    AIRPORT_HEADER,
    FLIGHT_CELL,
    FLIGHT_HEADER,
    make_df,
    make_legs,
    make_lines,
    collect_sorted_rows,
    stopped_before_writing,
)

AIRPORT_FILES = {
    "airports.csv": [
        AIRPORT_HEADER,
        "AAA,Old,Alphaville,CA,USA,34.5,-117",
        "AAA,  Alpha Field ,Alphaville,CA,USA,34.50,-117.25",
        "1C2,Gamma County, Smith,Gamma,SC,USA,34.68,-81.64",
        "DDD,Short Row",
        ",Nameless,Nowhere,NV,USA,1,2",
    ]
}
FIXES = [
    (1, "airports.csv", 4, "1C2", "First try", "Gamma", "SC", "USA", "34.68", "-81.64"),
    (
        2,
        "airports.csv",
        4,
        "1C2",
        " Gamma County, Smith",
        None,
        "SC",
        "USA",
        "34.68",
        "-81.64",
    ),
    (3, "airports.csv", 1, "HDR", "Fixes the header", "", "", "", "", ""),
]
FLIGHT_FILES = {
    "2007.csv": [
        FLIGHT_HEADER,
        "2007,1,1,WX,10,AAA,BBB,905,1010,T1,300,50",
        "2007,2,1,WX,10,AAA,BBB,905,1010,T1,300,60",
        "2007,2,30,WX,10,AAA,BBB,905,1010,T1,300,70",
        "2007,1,1,NA,10,AAA,CCC,905,1010,T1,300,50",
        "2007,1,1,WX",
    ],
    "2008.csv": [FLIGHT_HEADER],
    "resent.csv": [FLIGHT_HEADER, "2007,1,1,WX,10,AAA,BBB,910,NA,,300,NA"],
}
STORED_FLIGHTS = [("20070101", 910, None), ("20070201", 905, "T1")]
REJECTED_FLIGHTS = [
    ("2007.csv", 300, "bad_date"),
    ("2007.csv", 400, "missing_key"),
    ("2007.csv", 500, "field_count"),
]


def stored(warehouse, table_name, *columns):
    return collect_sorted_rows(read_current_rows(warehouse, table_name), *columns)


def assert_flight_files_are_loaded(warehouse):
    assert (
        stored(warehouse, "flights", "day_key", "dep_time", "tail_num")
        == STORED_FLIGHTS
    )
    assert (
        stored(warehouse, "flight_line_quarantine", "file_name", "position", "reason")
        == REJECTED_FLIGHTS
    )


def test_full_load_writes_tables_quarantines_and_report_idempotently(spark, warehouse):
    inputs = (
        make_lines(spark, AIRPORT_FILES),
        make_df(spark, "airport_fixes", FIXES),
        make_lines(spark, FLIGHT_FILES),
    )
    for _ in range(2):
        load_all(*inputs, warehouse)
        assert_flight_files_are_loaded(warehouse)
        assert stored(warehouse, "airports", "iata", "airport", "city", "repaired") == [
            ("1C2", "Gamma County, Smith", None, True),
            ("AAA", "Alpha Field", "Alphaville", False),
        ]
        quarantined = stored(warehouse, "airport_line_quarantine", "line_no", "reason")
        assert quarantined == [(5, "field_count"), (6, "missing_key")]
        assert stored(
            warehouse, "routes", "dest", "n_flights", "route_avg_air_time"
        ) == [("BBB", 4, 60.0)]
        assert stored(warehouse, "reconciliation") == [
            ("airports", 5, 2, False),
            ("flight_days", 3, 2, False),
            ("flights", 4, 2, False),
            ("routes", 2, 1, False),
        ]


def test_raw_load_quarantines_only_wrong_field_counts(spark, warehouse):
    assert (
        write_raw_records(make_lines(spark, FLIGHT_FILES), warehouse).read().count()
        == 5
    )
    assert stored(warehouse, "raw_line_quarantine") == [
        ("2007.csv", 500, "field_count", "2007,1,1,WX")
    ]


def test_trial_load_takes_first_lines_and_is_overwritten_by_next_load(spark, warehouse):
    flights.trial_load_flight_files(make_lines(spark, FLIGHT_FILES), 1, warehouse)
    assert stored(warehouse, "flights", "day_key", "file_name", "position") == [
        ("20070101", "resent.csv", 2)
    ]
    assert flights.write_flights(
        make_legs(spark, {"month": 6}), warehouse
    ).partitions() == [200706]


def test_takes_first_typed_records_per_year(spark):
    legs = make_legs(spark, *({"year": 2007 + i % 2} for i in range(300)))
    assert collect_sorted_rows(flights.take_first_records_per_year(legs, 2), "seq") == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]


@pytest.mark.parametrize(
    "stop", ["staged_flight_lines", "loaded_files", "flight_line_quarantine", "flights"]
)
def test_load_resumes_after_failure_at_any_stage(spark, warehouse, stop):
    lines = make_lines(spark, FLIGHT_FILES)
    with stopped_before_writing(stop):
        ResumableFlightLoad(warehouse, files_per_step=2).run(lines)
    ResumableFlightLoad(warehouse).run(lines)
    assert_flight_files_are_loaded(warehouse)


def test_load_skips_processed_files_and_orders_late_files_by_name(spark, warehouse):
    loader = ResumableFlightLoad(warehouse)
    loader.run(make_lines(spark, {"resent.csv": FLIGHT_FILES["resent.csv"]}))
    updated_lines = make_lines(
        spark, FLIGHT_FILES | {"resent.csv": [FLIGHT_HEADER, "never read"]}
    )
    loader.run(updated_lines)
    files_before_rerun = warehouse.table("flights").read().inputFiles()
    loader.run(updated_lines)

    assert_flight_files_are_loaded(warehouse)
    assert warehouse.table("flights").read().inputFiles() == files_before_rerun
    assert collect_sorted_rows(loader.report()) == [
        ("2007.csv", 5, 3, 1, 1),
        ("2008.csv", 0, 0, 0, 0),
        ("resent.csv", 1, 0, 1, 0),
    ]


def test_merge_overrides_base_recovers_from_failure_and_is_idempotent(spark, warehouse):
    flights.write_flights(
        make_legs(spark, {"seq": 100}, {"seq": 101, "month": 2}), warehouse
    )
    february_files = warehouse.table("flights").read([200702]).inputFiles()
    updates_df = make_legs(spark, {"tail_num": None}, {"day": 2}, {"day": 32})

    with stopped_before_writing("flights"):
        flights.merge_records(updates_df, Batch("week 1"), warehouse)
    assert stored(warehouse, "flights", "position") == [(100,), (101,)]
    for _ in range(2):
        flights.merge_records(updates_df, Batch("week 1"), warehouse)

    assert collect_sorted_rows(
        flights.get_merge_outcomes("week 1", warehouse),
        "day_key",
        "tail_num",
        "outcome",
    ) == [
        ("20070101", None, "updated"),
        ("20070102", "T1", "inserted"),
        ("20070201", "T1", "kept"),
    ]
    assert stored(warehouse, "flight_record_quarantine", "seq", "reason") == [
        (3, "bad_date")
    ]
    assert warehouse.table("flights").read([200702]).inputFiles() == february_files


def test_incremental_route_refresh_matches_rebuild_after_failure_and_replay(
    spark, warehouse
):
    base_records = [{}, {}, {"carrier": "AX", "tail_num": "T9"}, {"dest": "CCC"}]
    new_records = [
        {"carrier": "AX", "air_time": 70},
        {"carrier": "AX"},
        {"carrier": None, "air_time": 5},
    ]
    routes.write_routes(make_legs(spark, *base_records), warehouse)
    with stopped_before_writing("routes"):
        routes.add_to_routes(make_legs(spark, *new_records), Batch("week 1"), warehouse)
    for _ in range(2):
        routes.add_to_routes(make_legs(spark, *new_records), Batch("week 1"), warehouse)
    assert stored(warehouse, "routes") == collect_sorted_rows(
        summarize_routes(make_legs(spark, *base_records, *new_records))
    )


def test_route_refresh_resumes_with_different_cluster_size(spark, tmp_path):
    small_warehouse, large_warehouse = (
        Warehouse(spark, str(tmp_path), n_buckets) for n_buckets in (2, 7)
    )
    batches = [[{"dest": code} for code in "BCDEFGH"], [{"dest": "B", "carrier": "AX"}]]
    with stopped_before_writing("routes"):
        routes.add_to_routes(
            make_legs(spark, *batches[0]), Batch("feed", 0), small_warehouse
        )
    for batch_id, records in enumerate(batches):
        routes.add_to_routes(
            make_legs(spark, *records), Batch("feed", batch_id), large_warehouse
        )
    assert stored(large_warehouse, "routes") == collect_sorted_rows(
        summarize_routes(make_legs(spark, *batches[0], *batches[1]))
    )


def test_reads_use_latest_batch_per_route_before_and_after_compaction(spark, warehouse):
    batches = [
        [{"dest": code} for code in "BCD"],
        [{"dest": "B", "carrier": "AX"}] * 2,
        [{"dest": "B"}] * 2,
    ]
    for batch_id, records in enumerate(batches):
        routes.add_to_routes(
            make_legs(spark, *records), Batch("feed", batch_id), warehouse
        )
    table = warehouse.table("routes")
    expected = collect_sorted_rows(
        summarize_routes(make_legs(spark, *sum(batches, [])))
    )
    assert (table.read().count(), stored(warehouse, "routes")) == (7, expected)
    assert [row.carrier for row in find_route(table, "AAA", "B").collect()] == [
        "WX",
        "AX",
    ]
    routes.fold_routes(warehouse)
    assert collect_sorted_rows(table.read()) == expected and table.has_taken(
        Batch("feed", 2)
    )


def test_route_reload_removes_stale_ranks(spark, warehouse):
    routes.write_routes(
        make_legs(spark, {}, {"carrier": "AX"}, {"dest": "CCC"}), warehouse
    )
    routes.write_routes(make_legs(spark, {}), warehouse)
    assert stored(warehouse, "routes", "dest", "carrier", "carrier_rank") == [
        ("BBB", "WX", 1)
    ]


def test_airport_puts_are_idempotent(spark, warehouse, awkward_dir):
    airports.write_airports(
        read_input(spark, awkward_dir, "airport_records"), warehouse
    )
    states = [stored(warehouse, "airports")]
    for _ in range(2):
        airports.apply_puts(read_input(spark, awkward_dir, "airport_puts"), warehouse)
        states.append(stored(warehouse, "airports"))
    assert states[0] != states[1] == states[2]


@pytest.mark.parametrize(
    "deliveries", [[[0, 1, 2, 3]], [[0], [1, 3], [2]], [[2, 3], [1], [0]]]
)
def test_latest_put_wins_regardless_of_batching_and_arrival_order(
    spark, warehouse, deliveries
):
    puts = [
        (2, datetime(2008, 1, 1), "AAA", "city", None),
        (1, datetime(2008, 1, 1), "AAA", "city", "Tied"),
        (3, datetime(2007, 1, 1), "AAA", "city", "Late"),
        (4, datetime(2007, 1, 1), "AAA", "state", "NV"),
    ]
    airports.write_airports(
        make_df(spark, "airport_records", [(1, "AAA", "Alpha", "Base", "CA")]),
        warehouse,
    )
    for put_indices in deliveries:
        airports.apply_puts(
            make_df(spark, "airport_puts", [puts[i] for i in put_indices]), warehouse
        )
    assert stored(warehouse, "airports", "airport", "city", "state") == [
        ("Alpha", None, "NV")
    ]


@pytest.mark.parametrize("upsert", [flights.merge_records, flights.append_records])
def test_latest_source_takes_precedence_when_writes_interleave(
    spark, warehouse, upsert
):
    writes = [
        (Batch("feed", 0), 1, 1),
        (Batch("fix"), 9, 9),
        (Batch("feed", 1), 3, 3),
        (Batch("feed", 2), 2, 3),
    ]
    for batch, seq, expected_seq in writes:
        upsert(make_legs(spark, {"seq": seq}), batch, warehouse)
        flights.fold_flights(warehouse)
        assert stored(warehouse, "flights", "position") == [(expected_seq,)]


def test_files_are_clustered_by_day_and_skewed_day_is_split(large_cluster, tmp_path):
    days = [*range(1, 32), *[15] * 20]
    legs = make_legs(
        large_cluster,
        *(
            {"day": day, "flight_num": flight_num}
            for flight_num, day in enumerate(days * 40)
        )
    )
    flights_df = flights.write_flights(legs, Warehouse(large_cluster, tmp_path)).read()
    files_per_day = dict(
        flights_df.select("day_key", F.input_file_name())
        .distinct()
        .groupBy("day_key")
        .count()
        .collect()
    )
    assert (
        len(flights_df.inputFiles()) == 7
        and files_per_day.pop("20070115") >= 3
        and max(files_per_day.values()) <= 2
    )


def test_migration_quarantines_invalid_cells_with_reason(spark, warehouse):
    cells = [
        (1, "20070101", "X77AB", FLIGHT_CELL),
        (2, "20070101", "WX7AB", FLIGHT_CELL),
        (3, "20070101", "WX7AB", FLIGHT_CELL[:20]),
        (4, "2007011", "WX7AB", FLIGHT_CELL),
        (5, "20070101", "7AB", FLIGHT_CELL),
    ]
    assert collect_sorted_rows(
        migrate_cells(make_df(spark, "flight_cells", cells), warehouse).read(),
        "carrier",
    ) == [("X7",)]
    assert stored(warehouse, "flight_cell_quarantine", "write_seq", "reason") == [
        (3, "unreadable_value"),
        (4, "bad_date"),
        (5, "qualifier_mismatch"),
    ]
