"""Plausibility checks on well-formed values: distance mismatches, air time outliers and overlapping flights."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.aggregates import top_value
from skyledger.functions.geo import great_circle_miles
from skyledger.operators.joins import lookup_join, join_origin_and_dest
from skyledger.operators.quantiles import value_counts, with_median
from skyledger.operators.windows import SplitWindow, running_sum
from skyledger.plans.records import (
    get_latest_flights,
    filter_valid_keys,
    get_airport_coordinates,
    filter_route_records,
    with_actual_times,
)
from skyledger.schemas import ROUTE_KEY


def check_distances(
    legs: DataFrame, airport_records: DataFrame, tolerance: float = 0.1
) -> DataFrame:
    """Compare each route's most frequently reported distance with its great-circle distance.

    A route is flagged ``suspect`` if the relative error exceeds ``tolerance``.
    """
    counts_by_route = value_counts(
        filter_route_records(legs), ROUTE_KEY, "distance"
    ).groupBy(*ROUTE_KEY)
    routes = counts_by_route.agg(top_value("distance", "n").alias("reported_miles"))
    miles = great_circle_miles(
        *map(F.col, ["origin_lat", "origin_long", "dest_lat", "dest_long"])
    )
    distances = join_origin_and_dest(
        routes, get_airport_coordinates(airport_records), like=legs
    ).select(*ROUTE_KEY, "reported_miles", miles.alias("great_circle_miles"))
    error = F.abs(F.col("reported_miles") - F.col("great_circle_miles"))
    return distances.withColumn(
        "suspect", error > F.col("great_circle_miles") * tolerance
    )


def find_air_time_outliers(
    legs: DataFrame, min_records: int = 10, mad_threshold: float = 6
) -> DataFrame:
    """Return records whose air time is more than ``mad_threshold`` MADs from the route median.

    The MAD (median absolute deviation) has a floor of one minute. Outliers are detected on each route's distinct
    air times, and only the outlier values are joined back to the records.
    """
    records = filter_route_records(legs, "air_time").select(
        "seq", *ROUTE_KEY, "air_time"
    )
    counts_with_median = with_median(
        value_counts(records, ROUTE_KEY, "air_time"),
        ROUTE_KEY,
        "air_time",
        "route_median",
    )
    deviations = counts_with_median.withColumn(
        "offset", F.abs(F.col("air_time") - F.col("route_median"))
    )
    candidates = with_median(deviations, ROUTE_KEY, "offset", "route_mad").filter(
        F.col("n_total") >= min_records
    )
    outliers = candidates.filter(
        F.col("offset") > F.greatest("route_mad", F.lit(1)) * mad_threshold
    )
    outliers = outliers.select(*ROUTE_KEY, "air_time", "route_median", "route_mad")
    return lookup_join(records, outliers, [*ROUTE_KEY, "air_time"], "inner").select(
        "seq", *outliers.columns
    )


def find_overlapping_flights(legs: DataFrame) -> DataFrame:
    """Return flights that overlap in time with other flights of the same aircraft, with the overlap count.

    Uses a sweep line over each aircraft's events to avoid a self-join. A flight's overlap count is the number of
    other flights that take off before it lands, minus those that landed before it took off.
    """
    aircraft_window = SplitWindow(
        _to_movement_events(filter_valid_keys(legs)),
        ["tail_num"],
        ["minute", "turn", "seq", "landing"],
    )
    running_counts = aircraft_window.apply(
        _to_movement_events(
            get_latest_flights(legs, "tail_num", "dep_time", "arr_time")
        ),
        take_offs=running_sum(1 - F.col("landing")),
        landings=running_sum(F.col("landing")),
    )
    overlap_count = F.expr(
        "sum(IF(landing = 1, take_offs - 1, -landings)) AS n_overlaps"
    )
    return (
        running_counts.groupBy("seq", "tail_num", "day_key")
        .agg(overlap_count)
        .filter("n_overlaps > 0")
    )


def _to_movement_events(flights: DataFrame) -> DataFrame:
    """Expand each flight into a take-off event and a landing event.

    Flights that only share an endpoint must not count as overlapping, so ``turn`` breaks ties within a minute:
    landings first, then zero-duration flights, then take-offs.
    """
    return with_actual_times(flights.filter("tail_num IS NOT NULL")).selectExpr(
        "seq",
        "tail_num",
        "day_key",
        """stack(2, departs, IF(departs = arrives, 1, 2), 0,
                    arrives, IF(departs = arrives, 1, 0), 1) AS (minute, turn, landing)""",
    )
