"""Traffic queries over the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans.traffic import airports, periods
from skyledger.sources.datasets import read_input, read_legs


def carrier_monthly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each carrier's monthly flights, cancellations, on-time rate and mean delays."""
    return periods.summarize_carriers_by_month(
        read_legs(spark, data_dir), read_input(spark, data_dir, "carriers")
    )


def period_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flight totals by day, month, year and overall."""
    return periods.rollup_by_period(read_legs(spark, data_dir))


def airport_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traffic metrics for each served airport."""
    return airports.profile_airports(
        read_legs(spark, data_dir), read_input(spark, data_dir, "airport_records")
    )


def rolling_airport_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's daily mean departure delay and its seven-day moving average."""
    return airports.compute_rolling_departure_delay(read_legs(spark, data_dir))


def nearest_served_airport(
    spark: SparkSession, data_dir: str, within_miles: float = 25
) -> DataFrame:
    """Return the nearest served airport, up to ``within_miles`` away, for each airport with no flights."""
    airport_records = read_input(spark, data_dir, "airport_records")
    return airports.find_nearest_served_airports(
        airport_records, read_legs(spark, data_dir), within_miles
    )
