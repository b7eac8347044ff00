"""Reference data joins over the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans.enrichment.history import (
    build_cell_history,
    join_origin_names_as_of,
)
from skyledger.plans.enrichment.names import enrich_flights
from skyledger.sources.datasets import read_input


def flight_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every flight with its airline name, airport names and cities, and aircraft model."""
    inputs = [
        read_input(spark, data_dir, name)
        for name in ("legs", "airport_records", "carriers", "planes")
    ]
    return enrich_flights(*inputs)


def airport_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the versions of every airport cell with their validity intervals."""
    return build_cell_history(read_input(spark, data_dir, "airport_puts"))


def flights_airport_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every flight with its origin airport's name as of the flight date."""
    inputs = [
        read_input(spark, data_dir, name)
        for name in ("legs", "airport_puts", "airport_records")
    ]
    return join_origin_names_as_of(*inputs)
