"""The route summary: each route's mean duration and carriers ranked by frequency, with delays and most-used aircraft.

It is built in a single scan with no joins. Records are first pre-aggregated per aircraft; these partial aggregates
can be stored and updated incrementally, and every metric can be derived from them exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.aggregates import (
    mean_from_partials,
    partial_mean_aggs,
    merge_partial_mean_aggs,
    top_count,
    top_value,
)
from skyledger.plans.records import filter_route_records
from skyledger.schemas import FLIGHT_MEASURES, ROUTE_KEY, ROUTE_CARRIER_KEY

SOURCE_COLUMNS = [*ROUTE_CARRIER_KEY, "tail_num", *FLIGHT_MEASURES]


def summarize_routes(legs: DataFrame) -> DataFrame:
    """Return one ranked row per route and carrier. Records are not deduplicated."""
    return summarize_totals(route_totals(legs))


def route_totals(legs: DataFrame) -> DataFrame:
    """Compute counts and sums per route, carrier and aircraft. Null carriers and tail numbers form their own groups."""
    grouped = filter_route_records(legs).groupBy(*ROUTE_CARRIER_KEY, "tail_num")
    return grouped.agg(
        F.count("*").alias("n_flights"), *partial_mean_aggs(*FLIGHT_MEASURES)
    )


def sum_totals(totals: DataFrame, equipment_col: str = "tail_num") -> DataFrame:
    """Sum ``route_totals`` output per route, carrier and ``equipment_col``."""
    grouped = totals.groupBy(*ROUTE_CARRIER_KEY, equipment_col)
    return grouped.agg(
        F.sum("n_flights").alias("n_flights"),
        *merge_partial_mean_aggs(*FLIGHT_MEASURES),
    )


def negate_totals(totals: DataFrame) -> DataFrame:
    """Negate all counts and sums, producing rows that retract ``totals`` when summed."""
    return totals.withColumns(
        {
            name: -F.col(name)
            for name in totals.drop(*ROUTE_CARRIER_KEY, "tail_num").columns
        }
    )


def net_totals(totals: DataFrame) -> DataFrame:
    """Sum rows from ``route_totals`` and ``negate_totals``, and drop groups with no remaining records."""
    return sum_totals(totals).filter("n_flights > 0")


def summarize_totals(totals: DataFrame) -> DataFrame:
    """Build the route summary from ``route_totals`` output."""
    return rank_carriers(totals, "tail_num", "top_tail_num", "top_tail_flights")


def rank_carriers(
    totals: DataFrame, equipment_col: str, top_value_col: str, top_count_col: str
) -> DataFrame:
    """Aggregate totals per route, carrier and ``equipment_col`` into ranked carriers with their most-used equipment.

    Each window partition holds one row per carrier, regardless of the route's volume.
    """
    carrier_totals = totals.groupBy(*ROUTE_CARRIER_KEY).agg(
        F.sum("n_flights").alias("n_flights"),
        *merge_partial_mean_aggs(*FLIGHT_MEASURES),
        top_value(equipment_col, "n_flights").alias(top_value_col),
        top_count(equipment_col, "n_flights").alias(top_count_col),
    )
    # Records with a null carrier are excluded from the output, but count towards the route's mean duration.
    totals_with_route_avg = carrier_totals.withColumn(
        "route_avg_air_time",
        mean_from_partials("air_time", Window.partitionBy(*ROUTE_KEY)),
    )
    return totals_with_route_avg.filter("carrier IS NOT NULL").select(
        *ROUTE_CARRIER_KEY,
        frequency_rank().alias("carrier_rank"),
        "n_flights",
        F.try_divide("dep_delay_sum", "dep_delay_count").alias("avg_dep_delay"),
        F.try_divide("arr_delay_sum", "arr_delay_count").alias("avg_arr_delay"),
        top_value_col,
        top_count_col,
        "route_avg_air_time",
    )


def frequency_rank() -> Column:
    """Return each carrier's 1-based rank on its route by descending ``n_flights``, breaking ties by carrier code."""
    return F.row_number().over(
        Window.partitionBy(*ROUTE_KEY).orderBy(F.desc("n_flights"), "carrier")
    )


def build_route_overview(legs: DataFrame) -> DataFrame:
    """Return one row per route with its record count, top carrier and mean duration."""
    carrier_totals = (
        filter_route_records(legs)
        .groupBy(*ROUTE_CARRIER_KEY)
        .agg(F.count("*").alias("n"), *partial_mean_aggs("air_time"))
    )
    return carrier_totals.groupBy(*ROUTE_KEY).agg(
        F.sum("n").alias("n_flights"),
        top_value("carrier", "n").alias("top_carrier"),
        mean_from_partials("air_time").alias("route_avg_air_time"),
    )
