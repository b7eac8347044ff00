"""Tests for loading arbitrarily named CSV files and querying the warehouse. Some lines are intentionally malformed."""

import gzip
import json
import os
import random
import time

import pytest

from skyledger.cli import main
from skyledger.plans.loading.current import read_current_rows
from skyledger.plans.loading.routes import add_to_routes
from skyledger.sources.tables import Batch
from skyledger.sources.warehouse import Warehouse
from tests.support import FLIGHT_HEADER, make_legs, collect_sorted_rows, write_files

FILES = {
    "register.txt": [
        '"iata","city","airport","state","country","long","lat"',
        "AAA,Alphaville,Alpha,NA,USA,-117,34",
        "B",
    ],
    "y=2007/f.csv": [
        FLIGHT_HEADER,
        "2007,1,2,WX,11,AAA,BBB,905,1010,T1,300,50",
        "2007,1,2,NA,12,AAA,BBB,9:05,1010,T1,99999999999,50",
    ],
    "y=2008/f.csv": [
        "Year,Month,DayofMonth,UniqueCarrier,FlightNum,Dest,Origin,TailNum",
        "2008,4,30,WX,9,BBB,AAA,T2",
    ],
    "z/resent [1].csv": [
        FLIGHT_HEADER,
        "2007,1,2,WX,11,AAA,BBB,930,1010,T3,300,80",
        "2007,1,2,AX,1,BBB,AAA,1,2,T9,300,50",
    ],
    "names.csv": [
        "carrier_name,carrier",
        "Old,WX",
        '"West, ""Best"" Air",WX',
        "Northern,NA",
    ],
    "fleet.csv": [
        "model,built,tail_num",
        "Prop,1990,T1",
        "Jet,2001,T2",
        "Jet,,T3",
        ",,T9",
        "cut",
    ],
    "notes.csv": ["author,remark", "kim,hello"],
    "empty.csv": [],
    "_hidden.csv": [FLIGHT_HEADER],
    "_SUCCESS": [],
}


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    return write_files(tmp_path_factory.mktemp("mixed source"), FILES)


@pytest.fixture(scope="module")
def loaded(spark, source, tmp_path_factory):
    warehouse = Warehouse(spark, tmp_path_factory.mktemp("loaded"))
    main(["load", str(source), warehouse.root], spark)
    return warehouse


def test_load_records_every_source_file(loaded):
    assert collect_sorted_rows(loaded.table("source_files").read()) == [
        ("_hidden.csv", "unclaimed", 0, None, None),
        ("empty.csv", "unclaimed", 0, None, None),
        ("fleet.csv", "planes", 5, 1, 4),
        ("names.csv", "carriers", 3, 0, 2),
        ("notes.csv", "unclaimed", 1, None, None),
        ("register.txt", "airports", 2, 1, 1),
        ("y=2007/f.csv", "flights", 2, 1, 0),
        ("y=2008/f.csv", "flights", 1, 0, 1),
        ("z/resent [1].csv", "flights", 2, 0, 2),
    ]


def test_columns_are_mapped_by_file_header_and_latest_duplicate_is_kept(shown, loaded):
    assert shown("airport", loaded.root, "AAA") == [
        ["AAA", "Alpha", "Alphaville", "NA", "USA", "34", "-117"]
    ]
    assert collect_sorted_rows(
        loaded.table("flights").read(), "day_key", "origin", "dep_time"
    ) == [
        ("20070102", "AAA", 930),
        ("20070102", "BBB", 1),
        ("20080430", "AAA", None),
    ]


def test_unrecognized_files_are_reported(spark, source, capsys):
    main(["malformed", str(source), "flights"], spark)
    assert "No loader claims notes.csv" in capsys.readouterr().err


def test_routes_are_enriched_with_carrier_names_and_aircraft_models(shown, loaded):
    assert shown("route", loaded.root, "AAA", "BBB")[0][-4:] == [
        "60.0",
        'West, "Best" Air',
        "Jet",
        "2",
    ]
    assert shown("route", loaded.root, "BBB", "AAA")[0][-3:] == ["NULL"] * 3
    assert ("NA", "Northern") in collect_sorted_rows(
        loaded.table("carriers").read(), "carrier", "carrier_name"
    )


def test_reload_and_incremental_batch_leave_no_stale_name_or_rank(
    spark, shown, warehouse, tmp_path
):
    source_dir = write_files(
        tmp_path / "csv",
        {name: FILES[name] for name in ("register.txt", "y=2008/f.csv", "names.csv")},
    )
    shown("load", source_dir, warehouse.root)
    shown(
        "load",
        write_files(source_dir, {"names.csv": ["carrier,carrier_name", "AX,Axis"]}),
        warehouse.root,
    )
    add_to_routes(make_legs(spark, {"carrier": "AX"}), Batch("feed"), warehouse)
    assert collect_sorted_rows(
        read_current_rows(warehouse, "named_routes"), "carrier_rank", "carrier_name"
    ) == [(1, "Axis"), (2, None)]


def test_count_and_preview_commands(shown, loaded):
    counts = [
        shown("count", loaded.root, name)[0]
        for name in ("airports", "flights", "routes")
    ]
    assert counts == [["1", "1"], ["2", "3"], ["2", "2"]]
    first_day = shown("preview", loaded.root, "flights", "--keys", 1)
    assert [row[:4] for row in first_day] == [
        ["20070102", "1", "1", "AX1BBBAAA"],
        ["20070102", "1", "2", "WX11AAABBB"],
    ]
    routes = shown("preview", loaded.root, "routes")
    assert [row[:4] for row in routes] == [
        ["AAABBB", "1", "1", "WX"],
        ["BBBAAA", "2", "1", "AX"],
    ]
    assert (
        json.loads(routes[0][4]).items()
        >= {"n_flights": 3, "avg_dep_delay": None}.items()
    )


def test_verify_and_reconcile_report_differences_without_modifying_tables(
    shown, loaded, source, tmp_path
):
    files_before = [
        loaded.table(name).read().inputFiles()
        for name in ("airports", "flights", "routes")
    ]
    assert [row[-1] for row in shown("verify", source, loaded.root)] == ["true"] * 3

    changed_source = write_files(
        tmp_path,
        FILES
        | {"z/resent [1].csv": [FLIGHT_HEADER, "2009,1,1,WX,1,CCC,AAA,1,2,T1,3,4"]},
    )
    assert sorted(shown("verify", changed_source, loaded.root)) == [
        ["airports", *"11000", "true"],
        ["flights", *"33111", "false"],
        ["routes", *"22111", "false"],
    ]
    differences = shown("verify", changed_source, loaded.root, "--differences")
    assert [row[:2] for row in differences[:3]] == [
        ["flights", status] for status in ("extra", "different", "missing")
    ]
    assert [json.loads(row_json)["dep_time"] for row_json in differences[1][3:]] == [
        905,
        930,
    ]
    assert ["flight_days", "3", "2", "false"] in shown(
        "reconcile", changed_source, loaded.root
    )
    assert files_before == [
        loaded.table(name).read().inputFiles()
        for name in ("airports", "flights", "routes")
    ]


def test_unparseable_numbers_are_reported(shown, source):
    assert shown("unreadable", source) == [
        ["y=2007/f.csv", "3", "DepTime", "9:05", "not_integer"],
        ["y=2007/f.csv", "3", "Distance", "99999999999", "out_of_range"],
    ]


def test_month_old_file_is_ingested_exactly_once(shown, warehouse, tmp_path):
    landing_dir = write_files(
        tmp_path / "inbox",
        {"new.csv": FILES["y=2008/f.csv"], "notes.csv": FILES["notes.csv"]},
    )
    shown("pickup", landing_dir, warehouse.root)
    write_files(landing_dir, {"old.csv": FILES["z/resent [1].csv"]})
    os.utime(landing_dir / "old.csv", (time.time() - 30 * 86_400,) * 2)
    for _ in range(2):
        assert shown("pickup", landing_dir, warehouse.root) == [
            ["notes.csv", "unclaimed"]
        ]
        records = warehouse.table("flight_records").read()
        assert collect_sorted_rows(records, "file_name") == [
            ("new.csv",),
            ("old.csv",),
            ("old.csv",),
        ]


def test_resumed_load_does_not_open_processed_files(shown, warehouse, tmp_path):
    processed_file = write_files(tmp_path / "csv", {"2008.csv.gz": []}) / "2008.csv.gz"
    processed_file.write_bytes(gzip.compress("\n".join(FILES["y=2008/f.csv"]).encode()))
    report = shown("resume", processed_file.parent, warehouse.root)
    assert ["flights", "1", "1", "true"] in shown(
        "reconcile", processed_file.parent, warehouse.root
    )
    processed_file.write_bytes(b"reading this as gzip would fail")
    assert (
        shown("resume", processed_file.parent, warehouse.root)
        == report
        == [["2008.csv.gz", *"1010"]]
    )


def test_trial_load_stops_before_the_truncated_end_of_a_large_file(
    shown, warehouse, tmp_path
):
    rng = random.Random(0)
    lines = [
        FLIGHT_HEADER,
        *(
            f"2007,1,2,WX,{rng.randrange(10**9)},AAA,BBB,1,2,T1,3,4"
            for _ in range(600_000)
        ),
    ]
    truncated_file = write_files(tmp_path / "csv", {"2007.csv.gz": []}) / "2007.csv.gz"
    truncated_file.write_bytes(gzip.compress("\n".join(lines).encode(), 1)[:-1000])
    for n_records in (5, 7):
        assert (
            len(
                shown(
                    "trial",
                    truncated_file.parent,
                    warehouse.root,
                    "--records",
                    n_records,
                )
            )
            == n_records
        )


def test_trial_load_requires_replace_flag_to_overwrite_non_trial_flights(
    shown, capsys, source, warehouse
):
    shown("resume", source, warehouse.root)
    with pytest.raises(SystemExit):
        shown("trial", source, warehouse.root, "--records", 1)
    assert (
        "more than a trial" in capsys.readouterr().err
        and warehouse.table("flights").read().count() == 3
    )
    assert len(shown("trial", source, warehouse.root, "--records", 1, "--replace")) == 2
