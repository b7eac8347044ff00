"""Itineraries for flight numbers with multiple legs on the same day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.plans.records import get_latest_flights
from skyledger.schemas import FLIGHT_NUMBER_KEY


def build_multi_leg_itineraries(legs: DataFrame) -> DataFrame:
    """Return each multi-leg flight's legs in schedule order, and whether each starts where the previous one ended.

    Legs are deduplicated first, so a route appears at most once per itinerary. Most flight numbers have a single leg
    and are filtered out before ``collect_list``.
    """
    leg_struct = F.expr(
        "struct(sched_dep_time IS NULL AS unscheduled, sched_dep_time, seq, origin, dest)"
    )
    itineraries = (
        get_latest_flights(legs, "sched_dep_time", "distance")
        .withColumn("n_legs", F.count("*").over(Window.partitionBy(*FLIGHT_NUMBER_KEY)))
        .filter("n_legs > 1")
        .groupBy(*FLIGHT_NUMBER_KEY)
        .agg(
            F.sort_array(F.collect_list(leg_struct)).alias("legs"),
            F.sum("distance").alias("total_distance"),
        )
    )
    return itineraries.selectExpr(
        *FLIGHT_NUMBER_KEY,
        "size(legs) AS n_legs",
        "array_join(transform(legs, leg -> concat(leg.origin, '-', leg.dest)), ',') AS itinerary",
        "element_at(legs, 1).origin AS first_origin",
        "element_at(legs, -1).dest AS last_dest",
        "total_distance",
        "slice(legs.origin, 2, size(legs) - 1) = slice(legs.dest, 1, size(legs) - 1) AS is_connected",
    )
