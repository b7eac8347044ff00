"""Reconcile a wide-column dump with the source records cell by cell, to catch mismatches that counts would miss."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.snapshots import spill
from skyledger.plans.records import get_latest_flight_cells
from skyledger.schemas import CELL_FIELDS, CELL_KEY
from skyledger.sources.legacy_cells import decode_cells, get_latest_cells
from skyledger.sources.warehouse import Warehouse

_STATUSES = ["missing", "extra", "equal", "different"]


def compare_cells(legs: DataFrame, cells: DataFrame) -> DataFrame:
    """Return the key and ``status`` of every cell on either side. Values that fail to decode count as different."""
    expected = get_latest_flight_cells(legs).select(
        F.col("day_key").alias("row_key"),
        F.col("flight_id").alias("qualifier"),
        F.struct(*CELL_FIELDS).alias("source"),
    )
    status = (
        F.when(F.col("write_seq").isNull(), "missing")
        .when(F.col("source").isNull(), "extra")
        .when(F.col("source") == F.col("record"), "equal")
        .otherwise("different")
    )
    return expected.join(
        decode_cells(get_latest_cells(cells)), CELL_KEY, "full"
    ).select(*CELL_KEY, status.alias("status"))


def audit_store(legs: DataFrame, cells: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write the keys of mismatched cells to ``cell_differences`` and return counts by status for each row key."""
    comparison = spill(compare_cells(legs, cells)).rows
    warehouse.table("cell_differences").replace(comparison.filter("status <> 'equal'"))
    status_counts = [
        F.count_if(F.col("status") == status).alias(f"n_{status}")
        for status in _STATUSES
    ]
    return comparison.groupBy("row_key").agg(*status_counts)
