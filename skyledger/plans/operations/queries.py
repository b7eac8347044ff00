"""Rotation, itinerary and transfer queries over a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans.operations.itineraries import build_multi_leg_itineraries
from skyledger.plans.operations.rotations import (
    find_propagated_delays,
    compute_turnarounds,
)
from skyledger.plans.operations.transfers import (
    count_connections,
    find_one_stop_alternatives,
)
from skyledger.sources.datasets import read_input, read_legs


def through_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the itinerary of each flight number with multiple legs on the same day."""
    return build_multi_leg_itineraries(read_legs(spark, data_dir))


def aircraft_turnarounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each aircraft's ground times and flag airport mismatches between consecutive flights."""
    return compute_turnarounds(read_legs(spark, data_dir))


def delay_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace propagated delays in each aircraft's daily rotation back to the root flight."""
    return find_propagated_delays(read_legs(spark, data_dir))


def airport_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feasible connections, total and same-carrier, per airport and day."""
    return count_connections(read_legs(spark, data_dir))


def one_stop_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fastest one-stop alternative for each requested route with no direct service."""
    return find_one_stop_alternatives(
        read_input(spark, data_dir, "lookup_requests"), read_legs(spark, data_dir)
    )
