"""Individual route summary metrics, for callers that need only a subset and want to read fewer columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.plans.records import filter_route_records
from skyledger.plans.routes.summary import frequency_rank, summarize_routes
from skyledger.schemas import ROUTE_KEY, ROUTE_CARRIER_KEY


def compute_mean_durations(legs: DataFrame) -> DataFrame:
    """Compute each route's mean air time over all its records."""
    return (
        filter_route_records(legs)
        .groupBy(*ROUTE_KEY)
        .agg(F.avg("air_time").alias("route_avg_air_time"))
    )


def compute_mean_delays(legs: DataFrame) -> DataFrame:
    """Compute the mean departure and arrival delay per route and carrier."""
    grouped = filter_route_records(legs, "carrier").groupBy(*ROUTE_CARRIER_KEY)
    return grouped.agg(
        F.avg("dep_delay").alias("avg_dep_delay"),
        F.avg("arr_delay").alias("avg_arr_delay"),
    )


def count_by_route_carrier(legs: DataFrame) -> DataFrame:
    """Count records per route and carrier."""
    return (
        filter_route_records(legs, "carrier")
        .groupBy(*ROUTE_CARRIER_KEY)
        .agg(F.count("*").alias("n_flights"))
    )


def rank_carrier_counts(legs: DataFrame) -> DataFrame:
    """Return ``count_by_route_carrier`` output with each carrier's rank on its route."""
    return count_by_route_carrier(legs).withColumn("carrier_rank", frequency_rank())


def sort_by_route_and_frequency(counts: DataFrame) -> DataFrame:
    """Sort ``count_by_route_carrier`` output by route, then by descending flight count."""
    return counts.orderBy(*ROUTE_KEY, F.desc("n_flights"), "carrier")


def compute_route_metrics(legs: DataFrame, *metric_cols: str) -> DataFrame:
    """Compute the requested route summary columns in a single scan. Spark prunes the unused ones."""
    if not {"top_tail_num", "top_tail_flights"} & set(metric_cols):
        # No aircraft metric is requested, so null out tail_num to avoid pre-aggregating by aircraft.
        legs = legs.withColumn("tail_num", F.lit(None).cast("string"))
    return summarize_routes(legs).select(*ROUTE_CARRIER_KEY, *metric_cols)
