"""Route market analysis: competition, growth, popularity and delay distribution."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.aggregates import top_value
from skyledger.functions.dates import next_month
from skyledger.operators.quantiles import (
    nearest_rank_percentile,
    value_counts,
    with_cumulative_counts,
)
from skyledger.operators.snapshots import snapshot
from skyledger.operators.windows import SplitWindow, row_number
from skyledger.plans.records import (
    get_latest_flights,
    filter_valid_keys,
    filter_route_records,
)
from skyledger.plans.routes.measures import count_by_route_carrier
from skyledger.schemas import ROUTE_KEY, ROUTE_CARRIER_KEY


def measure_competition(legs: DataFrame) -> DataFrame:
    """Compute each route's carrier count, top carrier's share and Herfindahl index (sum of squared shares)."""
    carrier_flights = F.col("n").cast("double")
    return (
        count_by_route_carrier(legs)
        .withColumnRenamed("n_flights", "n")
        .groupBy(*ROUTE_KEY)
        .agg(
            F.sum("n").alias("n_flights"),
            F.count("*").cast("int").alias("n_carriers"),
            top_value("carrier", "n").alias("top_carrier"),
            (F.max(carrier_flights) / F.sum(carrier_flights)).alias("top_share"),
            (
                F.sum(carrier_flights * carrier_flights)
                / (F.sum(carrier_flights) * F.sum(carrier_flights))
            ).alias("concentration"),
        )
    )


def compare_years(legs: DataFrame, earlier_year: int, later_year: int) -> DataFrame:
    """Compare each route's flight count and mean arrival delay in two years, and label it opened, closed or continued.

    Only months present in both years are included, so that a partial year does not look like a decline.
    """
    legs = legs.filter(F.col("year").isin(earlier_year, later_year))
    year_months = {
        tuple(row)
        for row in filter_valid_keys(legs).select("year", "month").distinct().collect()
    }
    common_months = [
        month
        for month in range(1, 13)
        if {(earlier_year, month), (later_year, month)} <= year_months
    ]
    flights = get_latest_flights(
        legs.filter(F.col("month").isin(common_months)), "arr_delay"
    )
    counts = {
        year: F.count_if(F.col("year") == year) for year in (earlier_year, later_year)
    }
    delays = {
        year: F.avg(F.when(F.col("year") == year, F.col("arr_delay")))
        for year in (earlier_year, later_year)
    }
    status = (
        F.when(counts[earlier_year] == 0, "opened")
        .when(counts[later_year] == 0, "closed")
        .otherwise("continued")
    )
    return flights.groupBy(*ROUTE_KEY).agg(
        *(count.alias(f"flights_{year}") for year, count in counts.items()),
        status.alias("status"),
        *(delay.alias(f"avg_arr_delay_{year}") for year, delay in delays.items()),
    )


def compute_delay_percentiles(
    legs: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute exact nearest-rank percentiles of arrival delay per route and carrier."""
    delay_counts = value_counts(
        filter_route_records(legs, "carrier", "arr_delay"),
        ROUTE_CARRIER_KEY,
        "arr_delay",
    )
    return (
        with_cumulative_counts(delay_counts, ROUTE_CARRIER_KEY, "arr_delay")
        .groupBy(*ROUTE_CARRIER_KEY)
        .agg(
            F.sum("n").alias("n_delays"),
            *(
                nearest_rank_percentile("arr_delay", percentile).alias(f"p{percentile}")
                for percentile in percentiles
            ),
            F.max("arr_delay").alias("max_delay"),
        )
    )


def top_routes_by_month(legs: DataFrame, top_n: int) -> DataFrame:
    """Return each month's ``top_n`` busiest routes, with their rank among all routes in the previous month."""
    counts = (
        get_latest_flights(legs)
        .groupBy("ym", *ROUTE_KEY)
        .agg(F.count("*").alias("n_flights"))
    )
    counts = snapshot(counts.withColumn("fewer", -F.col("n_flights")))
    ranked = SplitWindow(counts, ["ym"], ["fewer", *ROUTE_KEY]).apply(
        counts.rows, route_rank=row_number()
    )
    ranked = ranked.select(
        "ym", F.col("route_rank").cast("int"), *ROUTE_KEY, "n_flights"
    )
    shifted_ranks = ranked.withColumn("ym", next_month(F.col("ym")))
    previous_ranks = shifted_ranks.selectExpr(
        "ym", *ROUTE_KEY, "route_rank AS previous_rank"
    )
    top_routes = ranked.filter(F.col("route_rank") <= top_n)
    return top_routes.join(previous_ranks, ["ym", *ROUTE_KEY], "left").select(
        *ranked.columns, "previous_rank"
    )
