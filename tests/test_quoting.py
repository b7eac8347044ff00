"""Tests for quoted and multiline fields against Python's CSV reader. Some quoting is intentionally malformed."""

import csv
import gzip
import io
import random

import pytest

from skyledger.session import clone_session
from skyledger.sources.lines import read_file_heads, read_lines
from skyledger.sources.quoting import MAX_RECORD_LINES_SETTING, Quoting, unquoted_fields
from tests.support import (
    AIRPORT_HEADER,
    FLIGHT_HEADER,
    get_query_plan,
    collect_sorted_rows,
    write_files,
)


def to_csv_text(records, **dialect):
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows(records)
    return buffer.getvalue()


def parse_reference_records(text):
    """Yield each record's starting line number and fields. Only a line feed counts as a line terminator."""
    reader = csv.reader(io.StringIO(text, newline="\n"))
    line_no = 1
    for record in reader:
        yield line_no, tuple(record)
        line_no = reader.line_num + 1


@pytest.mark.parametrize(
    "session, split_bytes", [("spark", 97), ("large_cluster", 2000)]
)
def test_multiline_records_are_reassembled_across_input_splits(
    request, tmp_path, session, split_bytes
):
    rng = random.Random(split_bytes)
    tokens = [*'ab,,"é \n', "\n\n", "\r\n", '""', '","', '"\n"']
    records = [
        ["".join(rng.choices(tokens, k=rng.choice([0, 1, 4]))) for _ in range(3)]
        for _ in range(300)
    ]
    records[100][1] = "a value across many splits\r\n" * 40
    file_contents = {
        "all.csv": to_csv_text(
            records, quoting=csv.QUOTE_ALL, lineterminator="\n"
        ).removesuffix("\n"),
        "windows.csv": to_csv_text(records),
        "packed.csv.gz": to_csv_text(records),
    }
    for name, text in file_contents.items():
        (tmp_path / name).write_bytes(
            gzip.compress(text.encode()) if name.endswith("gz") else text.encode()
        )

    spark = clone_session(
        request.getfixturevalue(session),
        {"spark.sql.files.maxPartitionBytes": str(split_bytes)},
    )
    result = read_lines(spark, str(tmp_path), "*", Quoting.MULTILINE)
    expected = sorted(
        (name, *record)
        for name, text in file_contents.items()
        for record in parse_reference_records(text)
    )
    assert (
        collect_sorted_rows(result, "file_name", "position", unquoted_fields())
        == expected
    )


def test_malformed_quoting_is_isolated_and_single_line_records_are_not_shuffled(
    spark, tmp_path
):
    lines = [
        "h,h",
        '5" pipe,a',
        '"two',
        'lines",b',
        '"never closed,c',
        *["d,d"] * 5,
        '6" pipe,e',
        '"f',
        'f",f',
        '"cut',
    ]
    source_dir = write_files(tmp_path, {"a.csv": lines})
    result = read_lines(
        clone_session(spark, {MAX_RECORD_LINES_SETTING: "5"}),
        str(source_dir),
        quoting=Quoting.MULTILINE,
    )
    expected = dict(enumerate(lines, 1)) | {3: '"two\nlines",b', 12: '"f\nf",f'}
    assert collect_sorted_rows(result, "position", "line") == [
        record for record in expected.items() if record[0] not in (4, 13)
    ]
    assert ") Exchange" not in get_query_plan(result)


def test_file_head_does_not_truncate_multiline_record(spark, tmp_path):
    source_dir = write_files(tmp_path, {"a.csv": ['"h', 'h"', '"a', "", 'a"', "b"]})
    heads = read_file_heads(spark, str(source_dir), ["a.csv"], 3, Quoting.MULTILINE)
    assert collect_sorted_rows(heads, "position", "line") == [
        (1, '"h\nh"'),
        (3, '"a\n\na"'),
    ]


@pytest.mark.parametrize("quoting, gap", [("fields", " "), ("multiline", "\n")])
def test_cli_commands_accept_quoted_files(shown, warehouse, tmp_path, quoting, gap):
    def quote_lines(*lines):
        records = [
            [field.replace(" ", f",{gap}") for field in line.split(",")]
            for line in lines
        ]
        return to_csv_text(records, quoting=csv.QUOTE_ALL).split("\r\n")[:-1]

    flights = [
        '2007,1,2,WX,1,AAA,BBB,NA,,T "1",300,50',
        "2007,2,30,WX,1,AAA,BBB,1,2,T 2,3,4",
        "cut",
    ]
    files = {
        "a.csv": quote_lines(FLIGHT_HEADER, *flights),
        "b.csv": quote_lines(AIRPORT_HEADER, "AAA,A B,NA,,USA,1,2", "C D"),
    }
    source_dir = write_files(tmp_path / "csv", files)
    quoting_args = ("--quoting", quoting)
    with pytest.raises(SystemExit):
        shown("load", source_dir, warehouse.root)
    shown("load", source_dir, warehouse.root, *quoting_args)
    write_files(
        source_dir,
        {"c.csv": quote_lines(FLIGHT_HEADER, "2007,1,3,WX,1,AAA,BBB,9:05,2,NA,3,70")},
    )
    shown("resume", source_dir, warehouse.root, *quoting_args)

    def read_table_rows(table_name, *columns):
        return collect_sorted_rows(warehouse.table(table_name).read(), *columns)

    n_extra_lines = gap.count("\n")
    assert read_table_rows(
        "flights", "day_key", "dep_time", "arr_time", "tail_num"
    ) == [
        ("20070102", None, None, f'T,{gap}"1"'),
        ("20070103", None, 2, None),
    ]
    assert read_table_rows("flight_line_quarantine", "position", "reason", "line") == [
        (3 + n_extra_lines, "bad_date", files["a.csv"][2]),
        (4 + 2 * n_extra_lines, "field_count", '"cut"'),
    ]
    assert read_table_rows("airports", "airport", "city", "state") == [
        (f"A,{gap}B", "NA", "")
    ]
    assert read_table_rows("airport_line_quarantine", "line_no", "line") == [
        (3 + n_extra_lines, f'"C,{gap}D"')
    ]
    assert read_table_rows("routes", "n_flights") == [(3,)]
    assert shown("unreadable", source_dir, *quoting_args) == [
        ["c.csv", "2", "DepTime", "9:05", "not_integer"]
    ]


def test_pickup_handles_quoted_files_and_batches_without_flights(
    shown, warehouse, tmp_path
):
    header = to_csv_text([FLIGHT_HEADER.split(",")], quoting=csv.QUOTE_ALL).strip()
    landing_dir = write_files(tmp_path / "inbox", {"empty.csv": []})
    quoting_args = ("--quoting", "multiline")
    shown("pickup", landing_dir, warehouse.root, *quoting_args)
    flights = [
        header,
        '2007,1,2,WX,1,AAA,BBB,1,2,"T,',
        '""1""",3,4',
        "cut",
        "2007,1,3,WX,1,AAA,BBB,1,2,T2,3,4",
    ]
    write_files(
        landing_dir, {"y=2007/a [1]+%.csv": flights, "notes.csv": ['"two', 'lines"']}
    )

    assert shown("pickup", landing_dir, warehouse.root, *quoting_args) == [
        ["notes.csv", "unclaimed"]
    ]
    assert collect_sorted_rows(
        warehouse.table("flight_records").read(), "position", "tail_num"
    ) == [(2, 'T,\n"1"'), (5, "T2")]
    quarantine = warehouse.table("landed_line_quarantine").read()
    assert collect_sorted_rows(quarantine) == [
        ("y=2007/a [1]+%.csv", 4, "field_count", "cut")
    ]
