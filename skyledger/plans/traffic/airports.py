"""Airport traffic metrics, and nearest served airport lookup for airports with no flights."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.aggregates import (
    mean_from_partials,
    partial_mean_aggs,
    top_value,
)
from skyledger.operators.nearest import find_nearest_sites
from skyledger.operators.snapshots import snapshot
from skyledger.plans.records import (
    get_latest_airports,
    get_latest_flights,
    get_airport_coordinates,
)
from skyledger.schemas import ROUTE_KEY, ROUTE_CARRIER_KEY


def profile_airports(legs: DataFrame, airport_records: DataFrame) -> DataFrame:
    """Return each served airport's name, state, flight and destination counts, top carrier and mean delays."""
    flights = get_latest_flights(legs, "dep_delay", "arr_delay")
    # Compute three grouping sets in one shuffle. These columns are never null in the input, so nulls identify the set.
    totals = flights.groupingSets(
        [["origin", "carrier"], ROUTE_KEY, ["dest"]], *ROUTE_CARRIER_KEY
    ).agg(F.count("*").alias("n"), *partial_mean_aggs("dep_delay", "arr_delay"))
    dep_filter = "FILTER (WHERE dest IS NULL)"
    arr_filter = "FILTER (WHERE origin IS NULL)"
    metrics = {
        "n_departures": F.expr(f"coalesce(sum(n) {dep_filter}, 0)"),
        "n_arrivals": F.expr(f"coalesce(sum(n) {arr_filter}, 0)"),
        "n_destinations": F.expr("count(origin, dest)"),
        "top_carrier": top_value("carrier", "n"),
        "avg_dep_delay": F.expr(
            f"try_divide(sum(dep_delay_sum) {dep_filter}, sum(dep_delay_count) {dep_filter})"
        ),
        "avg_arr_delay": F.expr(
            f"try_divide(sum(arr_delay_sum) {arr_filter}, sum(arr_delay_count) {arr_filter})"
        ),
    }
    airport_stats = totals.groupBy(F.coalesce(*ROUTE_KEY).alias("iata")).agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )
    enriched = airport_stats.join(
        get_latest_airports(airport_records, "airport", "state"), "iata", "left"
    )
    return enriched.select("iata", "airport", "state", *metrics)


def compute_rolling_departure_delay(legs: DataFrame, window_days: int = 7) -> DataFrame:
    """Compute each airport's flight count and mean departure delay, per day and over a rolling window.

    The window spans ``window_days`` calendar days, up to and including the current day.
    """
    grouped = get_latest_flights(legs, "dep_delay").groupBy(
        "origin", "day_key", "flight_date"
    )
    daily_totals = grouped.agg(
        F.count("*").alias("n_flights"), *partial_mean_aggs("dep_delay")
    )
    rolling_window = (
        Window.partitionBy("origin")
        .orderBy(F.unix_date("flight_date"))
        .rangeBetween(1 - window_days, 0)
    )
    return daily_totals.select(
        "origin",
        "day_key",
        "n_flights",
        F.try_divide("dep_delay_sum", "dep_delay_count").alias("avg_dep_delay"),
        F.sum("n_flights").over(rolling_window).alias(f"n_flights_{window_days}d"),
        mean_from_partials("dep_delay", rolling_window).alias(
            f"avg_dep_delay_{window_days}d"
        ),
    )


def find_nearest_served_airports(
    airport_records: DataFrame, legs: DataFrame, within_miles: float
) -> DataFrame:
    """Find the nearest served airport, up to ``within_miles`` away, for each unserved airport.

    An airport is served if it appears in any flight record. Airports without valid coordinates are excluded.
    """
    served_codes = (
        legs.unpivot([], ROUTE_KEY, "end", "iata")
        .select("iata")
        .distinct()
        .withColumn("served", F.lit(True))
    )
    airports = snapshot(
        get_airport_coordinates(airport_records).join(served_codes, "iata", "left")
    ).rows
    nearest = find_nearest_sites(
        airports.filter("served IS NULL"),
        airports.filter("served"),
        "iata",
        within_miles,
    )
    return nearest.select("iata", F.col("site").alias("nearest_iata"), "miles")
