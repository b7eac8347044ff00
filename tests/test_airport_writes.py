"""Tests for single-attribute puts, point-in-time lookups and the audit of manual fixes."""

import re

import pytest

from skyledger.plans.audit.queries import audit_airport_fixes
from skyledger.plans.loading.airports import (
    apply_puts,
    load_airport_files,
    write_airports,
)
from skyledger.plans.lookups.past import answer_point_in_time_requests
from skyledger.sources.datasets import read_input, read_line_table
from skyledger.sources.warehouse import Warehouse
from tests.support import (
    AIRPORT_HEADER,
    assert_same_rows,
    run_sql_definition,
    make_df,
    collect_sorted_rows,
    write_files,
)

REGISTER = [(number, f"A{number}", "Field", "Base", "CA") for number in range(60)]


def test_lookups_are_unaffected_by_out_of_order_or_duplicate_puts(
    spark, tmp_path, awkward_dir
):
    warehouse = Warehouse(spark, tmp_path, buckets=5)
    puts = read_input(spark, awkward_dir, "airport_puts")
    write_airports(read_input(spark, awkward_dir, "airport_records"), warehouse)
    for batch in (
        puts.filter("put_at > '2007-01-03'"),
        puts.filter("put_seq % 2 = 0"),
        puts,
    ):
        apply_puts(batch, warehouse)
    actual = answer_point_in_time_requests(
        read_input(spark, awkward_dir, "lookup_requests"), warehouse
    )
    assert_same_rows(
        actual.collect(), run_sql_definition("replay_airport_log", awkward_dir)
    )
    log = collect_sorted_rows(warehouse.table("airport_writes").read(), "put_seq")
    assert len(log) == len(set(log))


def test_put_command_upserts_one_attribute_and_keeps_history_until_reload(
    spark, shown, warehouse
):
    def city_as_of(code, timestamp):
        return [
            row[2:]
            for row in shown(
                "airport", warehouse.root, code, "city", "--as-of", timestamp
            )
        ]

    write_airports(make_df(spark, "airport_records", REGISTER), warehouse)
    assert city_as_of("A1", "2007-01-01") == [["Base", "NULL"]]
    for value, timestamp, expected in [
        ("First", "2007-06-01", "First"),
        (" Tied ", "2007-06-01", "Tied"),
    ]:
        assert shown("put", warehouse.root, "A1", "city", value, "--at", timestamp)[0][
            :4
        ] == ["A1", "Field", expected, "CA"]
    assert shown("put", warehouse.root, "A1", "city")[0][:4] == [
        "A1",
        "Field",
        "NULL",
        "CA",
    ]
    assert city_as_of("A1", "2007-05-31T23:59:59") == [["Base", "NULL"]]
    assert city_as_of("A1", "2007-06-01") == [["Tied", "2"]]

    write_airports(make_df(spark, "airport_records", REGISTER), warehouse)
    assert shown("put", warehouse.root, "NEW", "state", "NV")[0][:4] == [
        "NEW",
        "NULL",
        "NULL",
        "NV",
    ]
    assert (city_as_of("A1", "2007-06-01"), city_as_of("NEW", "2007-06-01")) == (
        [["Base", "NULL"]],
        [],
    )
    for code, attribute in [("A1", "City"), ("", "city")]:
        with pytest.raises(SystemExit):
            shown("put", warehouse.root, code, attribute, "x")


def test_audit_flags_exactly_the_quarantined_lines(spark, warehouse, awkward_dir):
    lines = read_line_table(spark, awkward_dir, "airport_lines")
    fixes = read_input(spark, awkward_dir, "airport_fixes")
    load_airport_files(lines, fixes, warehouse)
    flagged = audit_airport_fixes(spark, awkward_dir).filter(
        "status IN ('unrepaired', 'bad_fix')"
    )
    rejected = warehouse.table("airport_line_quarantine").read()
    assert (
        collect_sorted_rows(flagged, "file_name", "line_no")
        == collect_sorted_rows(rejected, "file_name", "line_no")
        != []
    )


def test_fixes_command_reports_fixes_with_shifted_line_numbers(shown, tmp_path):
    # The third line is intentionally malformed.
    files = {
        "a.csv": [AIRPORT_HEADER, "AAA,A,B,C,D,1,2", "BBB,B, Smith,B,C,D,1,2"],
        "fixes.csv": [
            f"fix_id,file_name,line_no,{AIRPORT_HEADER}",
            "1,a.csv,2,BBB,B,B,C,D,1,2",
        ],
    }
    assert shown(
        "fixes", write_files(tmp_path, files), "--fixes", tmp_path / "fixes.csv"
    ) == [
        ["a.csv", "2", "overridden", "1", "1", "true"],
        ["a.csv", "3", "unrepaired", "0", "NULL", "NULL"],
    ]
