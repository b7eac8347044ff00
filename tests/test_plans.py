"""Tests for physical plan properties that the jobs rely on at scale."""

import re

import pytest

from skyledger.catalog import discover_queries
from tests.support import get_query_plan

QUERIES = discover_queries()


def count_nodes(plan, name):
    return len(re.findall(rf"^\(\d+\) {name}", plan, re.MULTILINE))


def columns_read(plan):
    return {
        name
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
        for name in re.findall(r"(\w+):", schema)
    }


@pytest.mark.parametrize(
    "name, n_shuffles",
    [
        ("airport_connections", 4),
        ("approx_source_counts", 2),
        ("dedup_last_write", 1),
        ("join_carrier_frequency", 2),
        ("join_route_duration", 3),
        ("join_top_aircraft", 2),
        ("period_rollup", 3),
        ("route_delay_percentiles", 2),
        ("route_summary", 3),
        ("source_counts", 2),
    ],
)
def test_reports_use_single_scan_and_no_joins(spark, sample_dir, name, n_shuffles):
    plan = get_query_plan(QUERIES[name](spark, sample_dir))
    assert (count_nodes(plan, "Scan"), count_nodes(plan, "Exchange")) == (1, n_shuffles)
    assert "Join" not in plan


@pytest.mark.parametrize(
    "name, n_text_scans", [("csv_malformed_rows", 2), ("unreadable_values", 1)]
)
def test_line_column_is_scanned_once_per_table(spark, sample_dir, name, n_text_scans):
    assert (
        len(
            re.findall(
                "ReadSchema: .*,line:", get_query_plan(QUERIES[name](spark, sample_dir))
            )
        )
        == n_text_scans
    )


def test_adjacent_key_runs_reads_materialized_run_boundaries(spark, sample_dir):
    plan = get_query_plan(QUERIES["adjacent_key_runs"](spark, sample_dir))
    assert (count_nodes(plan, "Scan"), count_nodes(plan, "Exchange")) == (
        2,
        3,
    ) and "legs.parquet" not in plan


def test_flights_by_day_numbers_and_orders_rows_with_one_shuffle_and_sort(
    spark, sample_dir
):
    plan = get_query_plan(QUERIES["flights_by_day"](spark, sample_dir))
    assert re.findall(
        r"^\(\d+\) (Exchange|Sort)\nInput .*tail_num", plan, re.MULTILINE
    ) == ["Exchange", "Sort"]


def test_unused_columns_are_pruned(spark, sample_dir):
    assert columns_read(
        get_query_plan(QUERIES["route_competition"](spark, sample_dir))
    ) == {"origin", "dest", "carrier"}


def test_filters_are_pushed_down_to_scan(spark, sample_dir):
    assert "EqualTo(flight_num,2891)" in get_query_plan(
        QUERIES["flight_legs"](spark, sample_dir)
    )
    assert "EqualTo(year,2008)" in get_query_plan(
        QUERIES["late_arrival_risk"](spark, sample_dir)
    )


def test_head_per_file_pushes_down_byte_offset_filter(spark, sample_dir):
    assert "LessThanOrEqual(byte_offset," in get_query_plan(
        QUERIES["head_per_file"](spark, sample_dir, 10)
    )


def test_small_lookup_tables_are_broadcast_without_reshuffling_flights(
    spark, sample_dir
):
    plan = get_query_plan(QUERIES["flight_details"](spark, sample_dir))
    assert (count_nodes(plan, "Exchange"), count_nodes(plan, "BroadcastHashJoin")) == (
        1,
        4,
    )


def test_parsing_splits_lines_once_without_shuffle(spark, sample_dir):
    plan = get_query_plan(QUERIES["csv_scan_columns"](spark, sample_dir))
    assert (plan.count("split(line"), count_nodes(plan, "Exchange")) == (1, 0)


def test_global_window_is_partitioned(spark, sample_dir):
    assert "hashpartitioning(_slice" in get_query_plan(
        QUERIES["adjacent_key_runs"](spark, sample_dir)
    )
