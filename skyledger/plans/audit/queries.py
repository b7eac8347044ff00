"""Record counts and key checks over the tables in a data directory."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans.audit.counts import count_cells, count_records
from skyledger.plans.audit.fixes import audit_fixes
from skyledger.plans.audit.keys import (
    find_route_key_collisions,
    compare_candidate_keys,
    find_consecutive_key_runs,
    find_duplicate_keys,
)
from skyledger.plans.audit.overwrites import find_overwritten_records
from skyledger.plans.audit.store_diff import audit_store
from skyledger.schemas import DATE_PARTS, RAW_FLIGHT_KEY
from skyledger.sources.datasets import read_input, read_legs, read_line_table
from skyledger.sources.warehouse import Warehouse

CANDIDATE_KEYS = {
    "date": DATE_PARTS,
    "date_number": [*DATE_PARTS, "flight_num"],
    "date_carrier_number": [*DATE_PARTS, "carrier", "flight_num"],
    "full": RAW_FLIGHT_KEY,
}


def source_counts(
    spark: SparkSession,
    data_dir: str,
    day: date = date(2007, 1, 1),
    flight_num: int = 2891,
) -> DataFrame:
    """Count the raw records and their distinct days, routes and flight keys."""
    return count_records(read_legs(spark, data_dir), day, flight_num)


def count_row_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the row keys, cells and versions in the legacy flight store, and find its widest row."""
    return count_cells(read_input(spark, data_dir, "flight_cells"))


def adjacent_key_runs(
    spark: SparkSession,
    data_dir: str,
    keys: Sequence[str] = (*DATE_PARTS, "flight_num"),
) -> DataFrame:
    """Return runs of consecutive records with the same key, in load order."""
    return find_consecutive_key_runs(read_legs(spark, data_dir), keys)


def duplicate_keys(
    spark: SparkSession, data_dir: str, keys: Sequence[str] = tuple(RAW_FLIGHT_KEY)
) -> DataFrame:
    """Return the keys that occur more than once in the raw records."""
    return find_duplicate_keys(read_legs(spark, data_dir), keys)


def candidate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare four candidate keys for the flights table by how many records each would overwrite."""
    return compare_candidate_keys(read_legs(spark, data_dir), CANDIDATE_KEYS)


def text_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct routes that would collide in a store keyed by concatenated airport codes."""
    return find_route_key_collisions(read_legs(spark, data_dir))


def overwritten_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that a load overwrites, and what the next version changes or sets to null."""
    return find_overwritten_records(read_legs(spark, data_dir))


def store_source_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing, extra, equal and different cells per row key in the legacy flight store."""
    cells = read_input(spark, data_dir, "flight_cells")
    return audit_store(read_legs(spark, data_dir), cells, Warehouse.scratch(spark))


def audit_airport_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the effect of manual fixes on the airport files, and the lines that still need a fix."""
    return audit_fixes(
        read_line_table(spark, data_dir, "airport_lines"),
        read_input(spark, data_dir, "airport_fixes"),
    )
