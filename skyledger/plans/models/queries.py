"""Model training and evaluation queries over a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.plans.models.air_time import fit_air_time
from skyledger.plans.models.arrival_delay import fit_arrival_delays
from skyledger.plans.models.demand import backtest_departures
from skyledger.plans.models.lateness import fit_lateness, is_late
from skyledger.plans.models.route_kinds import cluster_routes
from skyledger.plans.records import get_latest_flights
from skyledger.sources.datasets import read_legs


def air_time_model(
    spark: SparkSession, data_dir: str, train_year: int = 2007, test_year: int = 2008
) -> DataFrame:
    """Train on ``train_year`` and return actual and predicted air times for ``test_year``."""
    legs = read_legs(spark, data_dir)
    flights = get_latest_flights(legs, "distance", "air_time")
    model = fit_air_time(flights.filter(F.col("year") == train_year))
    predictions = model.predict(flights.filter(F.col("year") == test_year), like=legs)
    return predictions.select("seq", "air_time", "predicted_air_time")


def arrival_delay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress arrival delay on departure delay and distance for each carrier."""
    return fit_arrival_delays(
        get_latest_flights(
            read_legs(spark, data_dir), "dep_delay", "distance", "arr_delay"
        )
    )


def late_arrival_risk(
    spark: SparkSession, data_dir: str, train_year: int = 2007, test_year: int = 2008
) -> DataFrame:
    """Train on ``train_year`` and return late arrival labels and predicted probabilities for ``test_year``."""
    flights = get_latest_flights(
        read_legs(spark, data_dir), "sched_dep_time", "arr_delay"
    )
    model = fit_lateness(flights.filter(F.col("year") == train_year))
    predictions = model.predict(flights.filter(F.col("year") == test_year))
    return predictions.select("seq", is_late().alias("is_late"), "late_probability")


def route_clusters(
    spark: SparkSession, data_dir: str, n_clusters: int = 5
) -> DataFrame:
    """Cluster routes by traffic, duration and punctuality."""
    return cluster_routes(read_legs(spark, data_dir), n_clusters)


def daily_flights_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2008, 4, 1),
    n_days: int = 30,
) -> DataFrame:
    """Return forecast and actual daily departures for each airport."""
    return backtest_departures(
        get_latest_flights(read_legs(spark, data_dir)), first_day, n_days
    )
