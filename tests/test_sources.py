"""Tests for the text file reader and the three input formats. Malformed lines and cells are intentional."""

import gzip

import pytest

from skyledger.schemas import AIRPORT_COLUMNS
from skyledger.sources import lines
from skyledger.sources.airport_csv import parse_airport_lines
from skyledger.sources.flight_csv import (
    parse_legs,
    parse_flight_lines,
    filter_well_formed_records,
)
from skyledger.sources.legacy_cells import decode_cells
from tests.support import (
    AIRPORT_HEADER,
    FLIGHT_CELL,
    make_df,
    make_lines,
    collect_sorted_rows,
)


def test_line_numbers_are_independent_of_file_splits(spark, tmp_path):
    texts = ["" if line_no % 7 == 3 else f"line {line_no}" for line_no in range(1, 401)]
    (tmp_path / "a b+c%20é.csv").write_text("\n".join(texts))
    (tmp_path / "windows.csv").write_bytes("\r\n".join([*texts, ""]).encode())
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress("\n".join(texts).encode()))
    (tmp_path / "other.txt").write_text("not asked for")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "333")

    lines_df = lines.read_lines(session, str(tmp_path), "*.csv*")
    names = ["a b+c%20é.csv", "packed.csv.gz", "windows.csv"]
    assert collect_sorted_rows(lines_df) == [
        (name, line_no, text) for name in names for line_no, text in enumerate(texts, 1)
    ]


def test_fetch_lines_selects_by_line_number(spark):
    lines_df = make_lines(
        spark, {"a": [f"a{line_no}" for line_no in range(1, 301)], "b": ["b1", "b2"]}
    )
    assert collect_sorted_rows(
        lines.fetch_lines(lines_df, "a", [2, 250, 999]), "line_no", "line"
    ) == [(2, "a2"), (250, "a250")]


@pytest.mark.parametrize("n_records", [0, 1, 2, 3, 4, 40])
def test_head_lines_is_independent_of_position_gaps(spark, n_records):
    file_positions = {
        "dense": range(-2, 30),
        "wide": range(0, 9000, 300),
        "late": range(2**40, 2**40 + 9),
        "short": [5],
    }
    rows = [
        (name, position, "text")
        for name, positions in file_positions.items()
        for position in positions
    ]
    head_df = lines.head_lines(
        make_df(spark, "file_name string, position bigint, line string", rows),
        n_records,
    )
    assert collect_sorted_rows(head_df, "file_name", "line_no", "position") == [
        (name, *numbered)
        for name in sorted(file_positions)
        for numbered in enumerate(file_positions[name][: n_records + 1], 1)
    ]


def test_records_are_numbered_across_files_excluding_headers(spark):
    numbered_df = lines.number_records(
        make_lines(spark, {"c": ["head", "z"], "b": ["head"], "a": ["head", "", "y"]})
    )
    assert collect_sorted_rows(numbered_df, "file_name", "line_no", "record_no") == [
        ("a", 1, None),
        ("a", 2, 1),
        ("a", 3, 2),
        ("b", 1, None),
        ("c", 1, None),
        ("c", 2, 3),
    ]


def test_flight_fields_are_mapped_by_per_file_header(spark):
    files = {
        "a": ["Year,Origin,TailNum", "2007,007,NA", "x, B,", "2007,A", ""],
        "b": ["Extra,Origin,Year", "1,C,2008"],
    }
    parsed_df = parse_flight_lines(
        make_lines(spark, files), ["year", "origin", "tail_num"]
    )
    assert collect_sorted_rows(parsed_df.filter("NOT well_formed"), "line") == [
        ("",),
        ("2007,A",),
    ]
    assert collect_sorted_rows(
        filter_well_formed_records(parsed_df), "year", "origin", "tail_num"
    ) == [
        (None, " B", None),
        (2007, "007", None),
        (2008, "C", None),
    ]


def test_null_markers_are_configurable(spark):
    lines_df = make_lines(spark, {"a": ["UniqueCarrier", "NA", "NULL"]})
    parsed_df = parse_flight_lines(lines_df, ["carrier"], missing=["NULL"])
    assert collect_sorted_rows(parsed_df, "line", "carrier") == [
        ("NA", "NA"),
        ("NULL", None),
    ]


def test_unknown_flight_columns_are_rejected(spark):
    with pytest.raises(ValueError, match="altitude"):
        parse_flight_lines(make_lines(spark, {}), ["altitude"])


def test_parse_legs_assigns_seq_in_load_order(spark):
    legs_df = parse_legs(
        make_lines(
            spark,
            {
                "b": ["Origin,Cancelled", "C,1"],
                "a": ["Origin,SchedDepTime", "A,905", "B,NA"],
            },
        )
    )
    assert collect_sorted_rows(
        legs_df, "seq", "origin", "sched_dep_time", "cancelled"
    ) == [
        (1, "A", 905, None),
        (2, "B", None, None),
        (3, "C", None, 1),
    ]


def test_airport_parser_preserves_strings_and_handles_quotes(spark):
    body = [
        '0E0,"Beta, ""Big"" Strip",,NA,"",34.50, -1 ',
        "1C2,Gamma, Smith,Gamma,SC,USA,34,-81",
        "DDD,Short",
        "",
    ]
    parsed_df = parse_airport_lines(
        make_lines(spark, {"airports.csv": [AIRPORT_HEADER, *body]})
    )
    assert collect_sorted_rows(parsed_df, "line_no", "well_formed") == [
        (2, True),
        (3, False),
        (4, False),
        (5, False),
    ]
    assert collect_sorted_rows(parsed_df.filter("well_formed"), *AIRPORT_COLUMNS) == [
        ("0E0", 'Beta, "Big" Strip', "", "NA", "", "34.50", " -1 ")
    ]


def test_only_well_formed_cells_are_decoded(spark):
    valid = (
        FLIGHT_CELL.replace("7", "-7")
        .replace("'A'", "'nan'")
        .replace("'B'", "''")
        .replace("'T'", "nan")
    )
    malformed = [
        valid[:-1],
        valid + " ",
        valid.replace("905.0", "905.5"),
        valid.replace("-7", "99999999999"),
        "",
        None,
    ]
    decoded_df = decode_cells(
        make_df(spark, "number int, cell_value string", enumerate([valid, *malformed]))
    )
    records = [
        record for _, record in collect_sorted_rows(decoded_df, "number", "record")
    ]
    assert records == [(905, None, -7, "nan", "", None, 3), *[None] * len(malformed)]
