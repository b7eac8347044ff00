"""Tests for late data, redelivery and failure recovery. Each delivery is one micro-batch, run after a job restart."""

from datetime import datetime
from functools import partial
from pathlib import Path

import pytest

from skyledger.operators.snapshots import snapshot
from skyledger.plans.loading.current import read_current_rows
from skyledger.plans.lookups.keyed import flights_on_day
from skyledger.plans.records import filter_valid_keys
from skyledger.plans.routes.summary import build_route_overview
from skyledger.schemas import INPUT_SCHEMAS
from skyledger.session import clone_session
from skyledger.sources.tables import Batch
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming import loads
from skyledger.streaming.answers import answer_route_stream
from skyledger.streaming.departures import departure_windows, monitor_departures
from skyledger.streaming.duty_periods import duty_periods, track_duty_periods
from skyledger.streaming.runner import (
    COMPACTION_INTERVAL_SETTING,
    run_until_caught_up,
    foreach_batch,
    with_compaction,
    stream_archive,
)
from skyledger.streaming.stopovers import read_matching_legs, match_stopovers
from tests.support import (
    FLIGHT_HEADER,
    make_df,
    leg_rows,
    make_legs,
    get_query_plan,
    collect_sorted_rows,
    stopped_after_writing,
    stopped_before_writing,
)


@pytest.fixture
def feed(spark, warehouse, tmp_path):
    """Run a job over two batches. The second fails before ``table`` is written, then after it, then succeeds."""

    def run_job(job, source, table, first_batch, second_batch):
        def run_stream():
            run_until_caught_up(
                job(
                    spark.readStream.schema(INPUT_SCHEMAS[source]).parquet(input_dir),
                    warehouse,
                )
            )

        input_dir = str(tmp_path / "inbox")
        make_df(spark, source, first_batch).write.parquet(input_dir)
        run_stream()
        make_df(spark, source, second_batch).write.mode("append").parquet(input_dir)
        for inject_failure in (stopped_before_writing, stopped_after_writing):
            with inject_failure(table):
                run_stream()
        run_stream()
        return (
            loads.airport_cells(warehouse)
            if table == "airport_cells"
            else read_current_rows(warehouse, table)
        )

    return run_job


def test_late_record_with_lower_seq_does_not_overwrite_flight(feed, warehouse):
    first_batch = leg_rows({"seq": 9, "tail_num": None}, {"seq": 3, "day": 2})
    second_batch = leg_rows({"seq": 5}, {"seq": 6, "day": 2}, {"seq": 7, "dest": None})
    flights_df = feed(
        loads.maintain_flights, "legs", "flights", first_batch, second_batch
    )
    assert collect_sorted_rows(flights_df, "position", "tail_num") == [
        (6, "T1"),
        (9, None),
    ]
    assert collect_sorted_rows(
        warehouse.table("flight_record_quarantine").read(), "seq", "reason"
    ) == [(7, "missing_key")]


def test_route_ranks_are_recomputed_without_double_counting(feed):
    routes_df = feed(
        loads.maintain_routes,
        "legs",
        "routes",
        leg_rows({"carrier": "AX"}, {}),
        leg_rows({"air_time": 80}),
    )
    assert collect_sorted_rows(
        routes_df, "carrier_rank", "carrier", "n_flights", "route_avg_air_time"
    ) == [
        (1, "WX", 2, 60.0),
        (2, "AX", 1, 60.0),
    ]


def test_older_put_adds_version_without_overwriting_and_duplicates_are_ignored(feed):
    latest_put = (1, datetime(2007, 2, 1), "AAA", "city", None)
    older_put = (2, datetime(2007, 1, 1), "AAA", "city", "Old")
    cells_df = feed(
        loads.maintain_airport_cells,
        "airport_puts",
        "airport_cells",
        [latest_put],
        [older_put, latest_put, older_put],
    )
    assert collect_sorted_rows(cells_df, "cell_value", "put_seq", "n_versions") == [
        (None, 1, 2)
    ]


def test_late_record_updates_windows_across_month_boundary(feed, warehouse):
    first_batch = leg_rows(
        {"sched_dep_time": 0, "dep_delay": 15}, {"month": 12, "sched_dep_time": 2460}
    )
    feed(
        monitor_departures,
        "legs",
        "departure_windows",
        first_batch,
        leg_rows({"sched_dep_time": 59, "cancelled": 1}),
    )
    assert collect_sorted_rows(departure_windows(warehouse)) == [
        ("AAA", datetime(2006, 12, 31, 23), 2, 1, 1, 7.5),
        ("AAA", datetime(2007, 1, 1, 0), 2, 1, 1, 7.5),
    ]


def test_retried_and_unmatched_requests_each_get_one_response(spark, feed):
    def make_request(request_id, dest):
        return {
            "request_id": request_id,
            "kind": "route",
            "origin": "AAA",
            "dest": dest,
        }

    job = partial(
        answer_route_stream,
        overview=snapshot(
            build_route_overview(make_legs(spark, {}, {"carrier": None}))
        ),
    )
    responses_df = feed(
        job,
        "lookup_requests",
        "route_answers",
        [make_request(1, "BBB")],
        [make_request(1, "BBB"), make_request(2, None)],
    )
    assert collect_sorted_rows(responses_df) == [
        (1, "AAA", "BBB", 2, "WX", 50.0),
        (2, "AAA", None, 0, None, None),
    ]


def test_late_record_merges_duty_periods_across_month_boundary(feed, warehouse):
    first_batch = leg_rows(
        {"day": 31, "dep_time": 2000},
        {"month": 2, "dep_time": 800},
        {"month": 2, "dep_time": 1401},
    )
    feed(
        track_duty_periods,
        "legs",
        "duty_periods",
        first_batch,
        leg_rows({"month": 2, "dep_time": 200, "air_time": None}),
    )
    assert collect_sorted_rows(duty_periods(warehouse)) == [
        ("T1", datetime(2007, 1, 31, 20), datetime(2007, 2, 1, 8), 3, 100),
        ("T1", datetime(2007, 2, 1, 14, 1), datetime(2007, 2, 1, 14, 1), 1, 50),
    ]


def test_legs_are_matched_once_regardless_of_ingestion_order(feed):
    onward_leg = {"origin": "BBB", "dest": "CCC", "dep_time": 1045, "arr_time": 1200}
    first_batch = leg_rows(
        onward_leg, {"origin": "CCC", "dest": "DDD", "dep_time": 1230}
    )
    second_batch = leg_rows(
        {"seq": 3}, {"seq": 4, "origin": "CCC", "dest": "EEE", "dep_time": 1201}
    )
    stopovers_df = feed(match_stopovers, "legs", "stopovers", first_batch, second_batch)
    assert collect_sorted_rows(
        stopovers_df, "first_seq", "second_seq", "stop_minutes"
    ) == [(1, 2, 30), (1, 4, 1), (3, 1, 45)]


def count_second_write_rows(warehouse, table_name):
    return warehouse.spark.read.parquet(
        f"{warehouse.root}/{table_name}/data/write=v2-*"
    ).count()


def test_incremental_batch_writes_only_affected_routes(feed, warehouse):
    history = leg_rows(
        *(
            {"dest": f"D{i}", "tail_num": tail_num}
            for i in range(300)
            for tail_num in "XYZ"
        )
    )
    routes_df = feed(
        loads.maintain_routes,
        "legs",
        "routes",
        history,
        leg_rows({"dest": "D7", "carrier": "AX"}),
    )
    assert routes_df.count() == 301
    assert [
        count_second_write_rows(warehouse, name) for name in ("route_totals", "routes")
    ] == [1, 2]


def test_incremental_batch_writes_only_affected_cells(feed, warehouse):
    history = [
        (seq, datetime(2007, 1, 1), f"A{seq}", "city", "Old") for seq in range(300)
    ]
    update = (300, datetime(2007, 1, 2), "A7", "city", "New")
    cells_df = feed(
        loads.maintain_airport_cells,
        "airport_puts",
        "airport_cells",
        history,
        [update, history[5]],
    )
    assert collect_sorted_rows(
        cells_df.groupBy("cell_value", "n_versions").count()
    ) == [("New", 2, 1), ("Old", 1, 299)]
    assert count_second_write_rows(warehouse, "airport_cells") == 1


@pytest.mark.parametrize(
    "job, table, read, n_written",
    [
        (
            loads.maintain_flights,
            "flights",
            lambda warehouse: flights_on_day(warehouse.table("flights"), "20070101"),
            1,
        ),
        (monitor_departures, "departure_windows", departure_windows, 2),
        (track_duty_periods, "duty_periods", duty_periods, 1),
    ],
)
def test_late_record_writes_only_affected_keys_until_compaction(
    feed, shown, warehouse, job, table, read, n_written
):
    history = leg_rows(
        *(
            {"month": month, "day": day}
            for month in range(1, 13)
            for day in range(1, 29)
        )
    )
    feed(job, "legs", table, history, leg_rows({"seq": 999, "dep_time": 930}))
    assert (
        count_second_write_rows(warehouse, table) == n_written
        and warehouse.table(table).version() == 2
    )
    rows_before = collect_sorted_rows(read(warehouse))
    shown("fold", warehouse.root)
    assert collect_sorted_rows(read(warehouse)) == rows_before and warehouse.table(
        table
    ).read().count() == n_written * len(history)


@pytest.mark.parametrize(
    "interval, expected", [("2", [0, 1, "fold", 2, 3, "fold"]), ("0", [0, 1, 2, 3])]
)
def test_stream_compacts_at_configured_interval(spark, tmp_path, interval, expected):
    calls = []
    warehouse = Warehouse(
        clone_session(spark, {COMPACTION_INTERVAL_SETTING: interval}), tmp_path
    )
    write_batch = with_compaction(
        lambda df, batch, _: calls.append(batch.number), lambda _: calls.append("fold")
    )
    for batch_id in range(4):
        write_batch(None, Batch("feed", batch_id), warehouse)
    assert (
        calls == expected and spark.conf.get(COMPACTION_INTERVAL_SETTING, None) is None
    )


def test_incremental_batch_joins_only_legs_of_same_flights(spark, feed, warehouse):
    history = leg_rows(
        *(
            {"day": day, "flight_num": flight_num}
            for day in range(1, 29)
            for flight_num in range(20)
        )
    )
    onward_leg = {"seq": 999, "origin": "BBB", "dest": "CCC", "dep_time": 1100}
    assert collect_sorted_rows(
        feed(match_stopovers, "legs", "stopovers", history, leg_rows(onward_leg)),
        "first_seq",
    ) == [(11,)]
    candidates_df = read_matching_legs(
        warehouse.table("stopover_legs"),
        filter_valid_keys(make_legs(spark, onward_leg)),
    )
    assert collect_sorted_rows(candidates_df, "seq") == [
        (11,),
        (999,),
    ] and "EqualTo(day_key,20070101)" in get_query_plan(candidates_df)


@pytest.mark.parametrize("n_files, is_copied", [(1, True), (30, False)])
def test_archive_is_streamed_in_batches_and_copied_only_if_needed(
    spark, warehouse, tmp_path, n_files, is_copied
):
    spark.range(300, numPartitions=n_files).write.parquet(str(tmp_path / "archive"))
    stream_df = stream_archive(spark, str(tmp_path / "archive"), "id bigint").select(
        "id", "_metadata.file_path"
    )
    batches = []
    run_until_caught_up(
        foreach_batch(
            stream_df,
            "backfill",
            warehouse,
            lambda df, *_: batches.append(df.collect()),
        )
    )
    assert len(batches) == 3
    assert sorted(row.id for batch in batches for row in batch) == list(range(300))
    assert (str(tmp_path) not in batches[0][0].file_path) == is_copied


def test_each_file_is_loaded_exactly_once_using_its_header(spark, warehouse, tmp_path):
    def run_stream():
        run_until_caught_up(loads.append_flight_files(str(input_dir), warehouse))

    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "b.csv").write_text(
        f"{FLIGHT_HEADER}\n2007,1,1,WX,10,AAA,BBB,905,1010,T1,300,50\n"
    )
    run_stream()
    (input_dir / "a.csv").write_text(
        "Dest,Origin,FlightNum,UniqueCarrier,DayofMonth,Month,Year\nB,A,1,WX,2,1,2007\nB,A\n"
    )
    with stopped_before_writing("flight_records"):
        run_stream()
    run_stream()

    def collect_by_file(table, column):
        return [
            (Path(path).name, value)
            for path, value in collect_sorted_rows(
                warehouse.table(table).read(), "file_name", column
            )
        ]

    assert collect_by_file("flight_records", "day_key") == [
        ("a.csv", "20070102"),
        ("b.csv", "20070101"),
    ]
    assert collect_by_file("landed_line_quarantine", "position") == [("a.csv", 3)]
