"""Data quality queries over the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.plans.quality import coverage, plausibility
from skyledger.plans.quality.profile import profile_columns
from skyledger.plans.quality.rules import validate_and_split_records
from skyledger.schemas import RECORD_COLUMNS
from skyledger.sources.datasets import read_input, read_legs
from skyledger.sources.warehouse import Warehouse


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fourteen source columns of the raw records."""
    return profile_columns(read_legs(spark, data_dir), RECORD_COLUMNS)


def validate_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and invalid records to separate tables, and return one row per rule violation."""
    invalid_table = validate_and_split_records(
        read_legs(spark, data_dir), Warehouse.scratch(spark)
    )
    return invalid_table.read().select("seq", F.explode("reasons").alias("rule_name"))


def orphan_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return codes that appear in flight records but are missing from the reference tables."""
    inputs = [
        read_input(spark, data_dir, name)
        for name in ("legs", "airport_records", "carriers", "planes")
    ]
    return coverage.find_unregistered_codes(*inputs)


def carrier_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date gaps in each carrier's records."""
    return coverage.find_coverage_gaps(read_legs(spark, data_dir))


def route_distance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each route's reported distance with the great-circle distance between its airports."""
    return plausibility.check_distances(
        read_legs(spark, data_dir), read_input(spark, data_dir, "airport_records")
    )


def air_time_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records with outlier air times that would distort their route's mean duration."""
    return plausibility.find_air_time_outliers(read_legs(spark, data_dir))


def aircraft_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flights that overlap in time with another flight of the same aircraft."""
    return plausibility.find_overlapping_flights(read_legs(spark, data_dir))
