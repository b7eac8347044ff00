"""Flight aggregates by calendar period. Cancelled flights are included; superseded records are excluded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.aggregates import mean_from_partials, partial_mean_aggs
from skyledger.plans.enrichment.names import with_carrier_name
from skyledger.plans.records import LATE_THRESHOLD_MINUTES, get_latest_flights
from skyledger.schemas import ROUTE_KEY

# Length of the YYYYMMDD prefix that identifies a period at each grain.
_PREFIX_LENGTHS = {"day": 8, "month": 6, "year": 4, "all": 0}


def summarize_carriers_by_month(legs: DataFrame, carriers: DataFrame) -> DataFrame:
    """Compute each carrier's monthly on-time rate, mean delays, and flight, cancellation, route and aircraft counts."""
    metrics = {
        "n_flights": F.count("*"),
        "n_cancelled": F.count_if(F.col("cancelled") == 1),
        "on_time_share": F.avg(
            (F.col("arr_delay") < LATE_THRESHOLD_MINUTES).cast("int")
        ),
        "avg_dep_delay": F.avg("dep_delay"),
        "avg_arr_delay": F.avg("arr_delay"),
        "n_routes": F.count_distinct(*ROUTE_KEY),
        "n_aircraft": F.count_distinct("tail_num"),
    }
    flights = get_latest_flights(
        legs, "tail_num", "dep_delay", "arr_delay", "cancelled"
    )
    monthly_stats = flights.groupBy("carrier", "ym").agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )
    return with_carrier_name(monthly_stats, carriers).select(
        "carrier", "ym", "carrier_name", *metrics
    )


def rollup_by_period(legs: DataFrame) -> DataFrame:
    """Roll up flights, routes, distance and mean delays by day, month, year and overall, keyed by date prefix."""
    stack_args = ", ".join(
        f"left(day_key, {length}), '{grain}'"
        for grain, length in _PREFIX_LENGTHS.items()
    )
    flights = get_latest_flights(legs, "distance", "dep_delay", "arr_delay")
    per_route = (
        flights.selectExpr(
            "*", f"stack({len(_PREFIX_LENGTHS)}, {stack_args}) AS (date_prefix, grain)"
        )
        .groupBy("date_prefix", "grain", *ROUTE_KEY)
        .agg(
            F.count("*").alias("n"),
            F.sum("distance").alias("distance"),
            *partial_mean_aggs("dep_delay", "arr_delay"),
        )
    )
    return per_route.groupBy("date_prefix", "grain").agg(
        F.sum("n").alias("n_flights"),
        F.count("*").alias("n_routes"),
        F.sum("distance").alias("total_distance"),
        mean_from_partials("dep_delay").alias("avg_dep_delay"),
        mean_from_partials("arr_delay").alias("avg_arr_delay"),
    )
