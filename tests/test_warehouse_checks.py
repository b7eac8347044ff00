"""Tests for warehouse preview and verification, checked against the SQL definitions of the three loads."""

import json
from itertools import groupby

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from skyledger.plans.loading.queries import inspect_warehouse, verify_warehouse
from tests.support import run_sql_definition, collect_sorted_rows, write_tables

KEYS = {
    "airports": ["iata"],
    "flights": ["day_key", "carrier", "flight_num", "origin", "dest"],
    "routes": ["origin", "dest", "carrier"],
}


def values(row, columns):
    return tuple(row[column] for column in columns)


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_preview_returns_all_rows_for_first_keys_in_order(request, spark, data):
    preview_specs = {
        "airports": (3, ["iata"], ["iata"], "iata"),
        "flights": (
            1,
            ["day_key"],
            ["flight_id", "carrier", "flight_num", "origin"],
            "flight_id",
        ),
        "routes": (10, ["origin", "dest"], ["origin", "carrier_rank"], "carrier"),
    }
    data_dir = request.getfixturevalue(data)
    expected = []
    for name, (limit, key_cols, order_cols, entry_col) in preview_specs.items():
        keyed_rows = sorted(
            ("".join(values(row, key_cols)), values(row, order_cols), row)
            for row in run_sql_definition(f"load_{name}", data_dir)
        )
        groups = [
            (row_key, [row for *_, row in group])
            for row_key, group in groupby(keyed_rows, lambda item: item[0])
        ]
        expected += [
            (
                name,
                row_key,
                key_pos,
                row_pos,
                row[entry_col],
                pytest.approx(row),
                len(groups),
                len(keyed_rows),
            )
            for key_pos, (row_key, rows) in enumerate(groups[:limit], 1)
            for row_pos, row in enumerate(rows, 1)
        ]
    assert [
        (*row[:5], json.loads(row[5]), *row[6:])
        for row in collect_sorted_rows(inspect_warehouse(spark, data_dir))
    ] == expected


def test_verification_counts_differences_from_repairs_and_resent_files(
    spark, sample_dir, tmp_path
):
    initial_dir = write_tables(tmp_path, {})
    expected = []
    for name in ("airport_lines", "flight_lines"):
        lines = pq.read_table(f"{sample_dir}/{name}.parquet")
        pq.write_table(
            lines.filter(~pc.starts_with(pc.field("file_name"), "resent")),
            tmp_path / f"{name}.parquet",
        )
    for name, key_cols in KEYS.items():
        source_rows, target_rows = (
            {
                values(row, key_cols): row | {"repaired": None}
                for row in run_sql_definition(f"load_{name}", data_dir)
            }
            for data_dir in (sample_dir, initial_dir)
        )
        n_different = sum(
            source_rows[key] != target_rows[key]
            for key in source_rows.keys() & target_rows
        )
        diff_counts = [
            len(source_rows.keys() - target_rows),
            len(target_rows.keys() - source_rows),
            n_different,
        ]
        expected.append((name, len(source_rows), len(target_rows), *diff_counts, False))
    assert collect_sorted_rows(verify_warehouse(spark, sample_dir)) == expected


def test_empty_tables_match_empty_sources(spark, empty_dir):
    assert collect_sorted_rows(verify_warehouse(spark, empty_dir)) == [
        (name, 0, 0, 0, 0, 0, True) for name in KEYS
    ]
