"""Route statistics queries over the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans.enrichment.names import with_carrier_name
from skyledger.plans.routes import fleet, market, measures
from skyledger.plans.routes.report import build_route_report
from skyledger.plans.routes.summary import summarize_routes
from skyledger.schemas import ROUTE_CARRIER_KEY
from skyledger.sources.datasets import read_input, read_legs
from skyledger.sources.warehouse import Warehouse


def route_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's mean duration and ranked carriers, with their mean delays and most-used aircraft."""
    return summarize_routes(read_legs(spark, data_dir))


def route_avg_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean air time per route."""
    return measures.compute_mean_durations(read_legs(spark, data_dir))


def carrier_avg_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean delays per route and carrier."""
    return measures.compute_mean_delays(read_legs(spark, data_dir))


def carrier_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flight count per route and carrier."""
    return measures.count_by_route_carrier(read_legs(spark, data_dir))


def carrier_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each route's carriers by flight count."""
    return measures.rank_carrier_counts(read_legs(spark, data_dir))


def sort_by_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return carrier flight counts sorted by route, with each route's most frequent carrier first."""
    return measures.sort_by_route_and_frequency(carrier_frequency(spark, data_dir))


def join_route_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean delays per route and carrier, with the route's mean duration."""
    return measures.compute_route_metrics(
        read_legs(spark, data_dir),
        "avg_dep_delay",
        "avg_arr_delay",
        "route_avg_air_time",
    )


def join_carrier_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean delays and record count per route and carrier."""
    return measures.compute_route_metrics(
        read_legs(spark, data_dir), "avg_dep_delay", "avg_arr_delay", "n_flights"
    )


def join_top_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flight count and most-used aircraft per route and carrier, keeping carriers with no known aircraft."""
    return measures.compute_route_metrics(
        read_legs(spark, data_dir), "n_flights", "top_tail_num", "top_tail_flights"
    )


def aircraft_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each aircraft's flight count and rank per route and carrier."""
    return fleet.rank_aircraft(read_legs(spark, data_dir))


def most_used_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most-used aircraft per route and carrier."""
    return fleet.get_top_aircraft(read_legs(spark, data_dir))


def most_used_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most-used aircraft model per route and carrier."""
    return fleet.get_top_models(
        read_legs(spark, data_dir), read_input(spark, data_dir, "planes")
    )


def carrier_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's carriers with their names, ranked by flight count."""
    enriched = with_carrier_name(
        carrier_rank(spark, data_dir), read_input(spark, data_dir, "carriers")
    )
    return enriched.select(
        *ROUTE_CARRIER_KEY, "carrier_name", "n_flights", "carrier_rank"
    )


def route_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the enriched route report to a table for lookup by origin and destination, and return it."""
    inputs = [
        read_input(spark, data_dir, name)
        for name in ("legs", "airport_records", "carriers", "planes")
    ]
    report_table = Warehouse.scratch(spark).table("route_report", inputs[0].count())
    report_table.replace(build_route_report(*inputs))
    return report_table.read()


def route_competition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return carrier competition metrics per route."""
    return market.measure_competition(read_legs(spark, data_dir))


def route_year_over_year(
    spark: SparkSession, data_dir: str, earlier_year: int = 2007, later_year: int = 2008
) -> DataFrame:
    """Compare each route across two years, using only the months present in both."""
    return market.compare_years(read_legs(spark, data_dir), earlier_year, later_year)


def route_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median and upper percentiles of arrival delay per route and carrier."""
    return market.compute_delay_percentiles(read_legs(spark, data_dir))


def monthly_top_routes(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """Return each month's busiest routes with their rank in the previous month."""
    return market.top_routes_by_month(read_legs(spark, data_dir), top_n)
