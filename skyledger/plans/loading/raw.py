"""The ``raw_records`` table: all flight files unioned by column name, typed but otherwise unmodified."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.concurrency import run_concurrently
from skyledger.sources.flight_csv import (
    flight_field_count,
    parse_flight_lines,
    filter_well_formed_records,
)
from skyledger.sources.lines import get_data_lines
from skyledger.sources.tables import Table
from skyledger.sources.warehouse import Warehouse


def write_raw_records(lines: DataFrame, warehouse: Warehouse) -> Table:
    """Overwrite the table, keeping duplicates and invalid keys. Malformed lines go to ``raw_line_quarantine``."""
    table = warehouse.table("raw_records")
    run_concurrently(
        warehouse.spark,
        lambda: table.replace(filter_well_formed_records(parse_flight_lines(lines))),
        lambda: warehouse.table("raw_line_quarantine").replace(
            _get_malformed_lines(lines)
        ),
    )
    return table


def _get_malformed_lines(lines: DataFrame) -> DataFrame:
    n_fields = flight_field_count(lines)
    malformed = get_data_lines(lines, expected=n_fields).filter(
        n_fields != F.col("expected")
    )
    return malformed.select(
        "file_name", "position", F.lit("field_count").alias("reason"), "line"
    ).hint("rebalance")
